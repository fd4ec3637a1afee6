SELECT prim_state, element_id, count(DISTINCT occ_code) AS occupations, sum(tot_emp) AS tot_emp,
       sum(need * tot_emp) / sum(tot_emp) AS weighted_importance
FROM wages JOIN (SELECT occ_code, element_id, avg(importance) AS need FROM importances GROUP BY ALL) USING (occ_code)
WHERE tot_emp > 0 AND prim_state IS NOT NULL GROUP BY prim_state, element_id
