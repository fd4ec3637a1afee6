SELECT area, naics, occ_code, prim_state,
       regexp_full_match(occ_code, '\d\d-\d{4}') IS NOT TRUE AS bad_code,
       area || naics || prim_state IS NULL AS missing_key,
       len(list_filter(measures, lambda cell: cell NOT IN ('*', '**', '#', '~') AND (
           regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?') AND isfinite(TRY_CAST(cell AS DOUBLE))
       ) IS NOT TRUE)) > 0 AS non_numeric,
       count(area || naics || occ_code) OVER (PARTITION BY area, naics, occ_code) > 1 AS duplicate_key
FROM (SELECT *, list_value(*COLUMNS('emp|jobs|pct|mean|median')) AS measures FROM wages_text)
QUALIFY bad_code OR missing_key OR non_numeric OR duplicate_key
