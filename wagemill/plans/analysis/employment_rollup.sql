SELECT CASE WHEN prim_state IS NULL THEN if(soc_major_group IS NULL, 'all', 'group')
            ELSE if(soc_major_group IS NULL, 'state', 'state_group') END AS grain,
       prim_state, soc_major_group, count(*) AS row_count, count(DISTINCT occ_code) AS occupations,
       sum(tot_emp) AS tot_emp,
       sum(a_mean * tot_emp) FILTER (a_mean > 0 AND tot_emp > 0) / sum(tot_emp) FILTER (a_mean > 0 AND tot_emp > 0)
           AS weighted_a_mean
FROM (SELECT *, left(occ_code, 2) AS soc_major_group FROM detailed)
GROUP BY CUBE (prim_state, soc_major_group) HAVING row_count > 0
