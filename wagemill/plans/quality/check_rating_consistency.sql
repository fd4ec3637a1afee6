SELECT onet_soc_code, element_id, scale_id, data_value, rating_date, fault
FROM (
    SELECT *, CASE scale_id WHEN 'im' THEN data_value NOT BETWEEN 1 AND 5
                            WHEN 'lv' THEN data_value NOT BETWEEN 0 AND 7 END AS off_scale,
           data_value < lower_ci_bound OR data_value > upper_ci_bound OR lower_ci_bound > upper_ci_bound
               AS outside_bounds,
           rating_date IS NOT NULL AND rating_month IS NULL AS bad_date
    FROM skills
)
UNPIVOT (applies FOR fault IN (off_scale, outside_bounds, bad_date))
WHERE applies
