SELECT occ_code, area, naics, prim_state, a_mean,
       quantile_cont(a_mean, 0.25) OVER code AS q1, quantile_cont(a_mean, 0.75) OVER code AS q3,
       if(a_mean < q1, 'low', 'high') AS side
FROM wages WHERE occ_code IS NOT NULL
WINDOW code AS (PARTITION BY occ_code)
QUALIFY a_mean < q1 - 3 * (q3 - q1) OR a_mean > q3 + 3 * (q3 - q1)
