SELECT occ_code, count(*) AS row_count, sum(tot_emp) AS total_emp,
       sum(a_mean * tot_emp) / nullif(total_emp, 0) AS weighted_a_mean,
       sum(h_mean * tot_emp) / nullif(total_emp, 0) AS weighted_h_mean
FROM wages WHERE occ_code <> '00-0000' GROUP BY occ_code
