SELECT onet_soc_code, element_id AS skill_id, occ_code AS oews_occ_code, occ_title AS oews_occ_title,
       tot_emp, a_mean, h_mean
FROM skills_lowered
LEFT JOIN collapsed ON occ_code = split_part(onet_soc_code, '.', 1) AND onet_soc_code IS NOT NULL AND prim_state = 'md'
WHERE scale_id = 'im'
