WITH sides AS (
    SELECT prim_state, occupation, is_new, sum(tot_emp) AS emp, sum(a_mean * tot_emp) / emp AS pay
    FROM release_rows WHERE tot_emp > 0 AND a_mean > 0 GROUP BY prim_state, occupation, is_new
)
SELECT prim_state, count(*) AS occupations,
       sum(o.pay * o.emp) / sum(o.emp) AS old_wage, sum(n.pay * n.emp) / sum(n.emp) AS new_wage,
       sum(n.pay * o.emp) / sum(o.emp) / old_wage AS pay_factor, new_wage / old_wage / pay_factor AS mix_factor
FROM (FROM sides WHERE NOT is_new) o JOIN (FROM sides WHERE is_new) n USING (prim_state, occupation)
GROUP BY prim_state
