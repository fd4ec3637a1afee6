SELECT 'wage_estimates' AS table_name, occ_code AS code, area, naics, NULL AS element_id, NULL AS scale_id,
       count(*) AS row_count, count(DISTINCT a_mean) AS distinct_values
FROM wages WHERE occ_code || area || naics IS NOT NULL GROUP BY occ_code, area, naics HAVING count(*) > 1
UNION ALL
SELECT 'skill_ratings', onet_soc_code, NULL, NULL, element_id, scale_id, count(*), count(DISTINCT data_value)
FROM skills WHERE onet_soc_code || element_id || scale_id IS NOT NULL
GROUP BY onet_soc_code, element_id, scale_id HAVING count(*) > 1
