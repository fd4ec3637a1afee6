SELECT occ_code, sum(tot_emp) AS total_emp, sum(tot_emp) FILTER (a_mean IS NOT NULL) AS covered_emp,
       sum(a_mean * tot_emp) / nullif(total_emp, 0) AS weighted_all,
       sum(a_mean * tot_emp) / nullif(covered_emp, 0) AS weighted_covered,
       covered_emp / nullif(total_emp, 0) AS coverage
FROM wages WHERE occ_code IS NOT NULL GROUP BY occ_code
