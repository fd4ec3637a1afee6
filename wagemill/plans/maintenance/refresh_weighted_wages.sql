SELECT occ_code, revisions, emp_before, emp_after, wage_before, wage_after
FROM (SELECT occ_code, count(*) AS revisions FROM keyed_revisions GROUP BY occ_code)
LEFT JOIN (
    SELECT occ_code, sum(tot_emp) AS emp_before, sum(a_mean * tot_emp) / nullif(emp_before, 0) AS wage_before
    FROM base_estimates GROUP BY occ_code
) USING (occ_code)
LEFT JOIN (
    SELECT occ_code, sum(tot_emp) AS emp_after, sum(a_mean * tot_emp) / nullif(emp_after, 0) AS wage_after
    FROM merged_estimates GROUP BY occ_code
) USING (occ_code)
