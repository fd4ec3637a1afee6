SELECT prim_state, count(DISTINCT occ_code) AS occupations, sum(jobs) AS tot_emp,
       sum(a_mean * jobs) / sum(jobs) AS actual_wage, sum(benchmark * jobs) / sum(jobs) AS expected_wage,
       actual_wage / expected_wage AS wage_index
FROM (
    SELECT prim_state, occ_code, a_mean, tot_emp AS jobs,
           sum(a_mean * tot_emp) OVER code / sum(tot_emp) OVER code AS benchmark
    FROM detailed WHERE a_mean > 0 AND tot_emp > 0 WINDOW code AS (PARTITION BY occ_code)
)
GROUP BY prim_state
