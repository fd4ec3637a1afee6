SELECT prim_state, occ_code, jobs AS tot_emp, jobs / sum(jobs) OVER (PARTITION BY prim_state) AS state_share,
       state_share / (sum(jobs) OVER (PARTITION BY occ_code) / sum(jobs) OVER ()) AS location_quotient
FROM (SELECT prim_state, occ_code, sum(tot_emp) AS jobs FROM detailed WHERE tot_emp > 0 GROUP BY ALL)
