SELECT onet_soc_code, occ_code, nullif(regexp_extract(onet_soc_code, '^(\d\d)-', 1), '') AS soc_major_group, title,
       (SELECT min(occ_title) FROM wages WHERE wages.occ_code = children.occ_code) AS occ_title,
       count(*) OVER (PARTITION BY occ_code) AS child_count
FROM (
    SELECT onet_soc_code, split_part(onet_soc_code, '.', 1) AS occ_code, min(title) AS title
    FROM skills WHERE onet_soc_code IS NOT NULL GROUP BY ALL
) children
