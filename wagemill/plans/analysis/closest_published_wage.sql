SELECT onet_soc_code, if(a_mean IS NULL, 'none', ['parent', 'broad', 'major', 'total'][step]) AS match_level,
       occ_code AS matched_code, a_mean
FROM (
    SELECT DISTINCT onet_soc_code, unnest([1, 2, 3, 4]) AS step,
           [onet_soc_code[:7], onet_soc_code[:6] || '0', onet_soc_code[:2] || '-0000', '00-0000'][step] AS ancestor
    FROM skills WHERE regexp_full_match(onet_soc_code, '\d\d-\d{4}\.\d\d')
)
LEFT JOIN (
    SELECT occ_code, avg(a_mean) AS a_mean FROM wages WHERE prim_state = 'md' AND a_mean IS NOT NULL GROUP BY occ_code
) ON occ_code = ancestor
QUALIFY row_number() OVER (PARTITION BY onet_soc_code ORDER BY a_mean IS NULL, step) = 1
