SELECT element_id, count(*) AS code_count, nullif(regr_slope(pay, importance), 'nan'::DOUBLE) AS wage_per_point,
       nullif(corr(pay, importance), 'nan'::DOUBLE) AS correlation
FROM importances JOIN pay USING (occ_code) GROUP BY element_id
