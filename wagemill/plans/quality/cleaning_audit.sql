SELECT column_name, count(*) - count(lowered) AS was_null, count(*) FILTER (bare = '') AS blank,
       count(*) FILTER (bare <> '' AND masked IS NULL) AS marker,
       count(masked) FILTER (bare <> '' AND is_measure AND number IS NULL) AS not_number,
       count(masked) FILTER (bare <> '' AND (NOT is_measure OR number IS NOT NULL) AND bare <> masked) AS stripped,
       count(masked) FILTER ((NOT is_measure OR number IS NOT NULL) AND bare = masked) AS kept
FROM cells
WHERE table_name = 'wage_estimates'
  AND column_name NOT IN ('area', 'area_title', 'naics', 'own_code', 'o_group', 'footnote')
GROUP BY column_name
