WITH sides AS (
    SELECT occupation, is_new, string_agg(DISTINCT occ_code, ',' ORDER BY occ_code) AS codes, sum(tot_emp) AS emp,
           sum(a_mean * tot_emp) / nullif(emp, 0) AS a_wage, sum(h_mean * tot_emp) / nullif(emp, 0) AS h_wage
    FROM release_rows GROUP BY occupation, is_new
)
SELECT coalesce(o.codes, '') AS old_codes, coalesce(n.codes, '') AS new_codes,
       o.emp AS old_emp, n.emp AS new_emp, n.emp / nullif(o.emp, 0) AS emp_ratio,
       o.a_wage AS old_a_wage, n.a_wage AS new_a_wage, n.a_wage / nullif(o.a_wage, 0) AS a_wage_ratio,
       o.h_wage AS old_h_wage, n.h_wage AS new_h_wage, n.h_wage / nullif(o.h_wage, 0) AS h_wage_ratio
FROM (FROM sides WHERE NOT is_new) o FULL JOIN (FROM sides WHERE is_new) n USING (occupation)
