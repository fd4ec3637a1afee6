SELECT occ_code, occ_title, prim_state, tot_emp, jobs_1000, mean_prse, emp_prse,
       a_mean, a_median, a_pct10, a_pct25, a_pct75, a_pct90, h_mean, h_median, h_pct10, h_pct25, h_pct75, h_pct90,
       annual, hourly, pct_total, pct_rpt
FROM wages
