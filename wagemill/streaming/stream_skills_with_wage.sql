SELECT onet_soc_code, element_id AS skill_id, occ_code AS oews_occ_code, tot_emp, a_mean, h_mean
FROM skill_wages WHERE prim_state = 'md'
