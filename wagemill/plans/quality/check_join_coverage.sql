SELECT occ_code, coalesce(COLUMNS('_rows|_codes'), 0),
       CASE WHEN w.wage_rows IS NULL THEN 'no_wages' WHEN s.skill_rows IS NULL THEN 'no_children'
            WHEN w.state_rows = 0 THEN 'not_in_state' ELSE 'matched' END AS status
FROM (
    SELECT occ_code, count(*) AS wage_rows, count(*) FILTER (prim_state = 'md') AS state_rows
    FROM wages WHERE occ_code IS NOT NULL GROUP BY ALL
) w FULL JOIN (
    SELECT split_part(onet_soc_code, '.', 1) AS occ_code, count(*) AS skill_rows,
           count(DISTINCT onet_soc_code) AS child_codes
    FROM skills_lowered WHERE onet_soc_code IS NOT NULL GROUP BY ALL
) s USING (occ_code)
