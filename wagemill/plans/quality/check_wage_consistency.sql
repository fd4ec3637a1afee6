SELECT area, naics, occ_code, prim_state, a_mean, h_mean, fault
FROM (
    SELECT *, list_min(measures) < 0 AS negative_figure,
           yearly <> list_sort(yearly) AS annual_percentiles_fall,
           by_hour <> list_sort(by_hour) AS hourly_percentiles_fall,
           abs(a_mean - 2080 * h_mean) > 0.01 * abs(a_mean) AS means_disagree
    FROM (
        SELECT *, list_value(*COLUMNS('emp|jobs|pct|mean|median')) AS measures,
               list_filter([a_pct10, a_pct25, a_median, a_pct75, a_pct90], lambda x: x IS NOT NULL) AS yearly,
               list_filter([h_pct10, h_pct25, h_median, h_pct75, h_pct90], lambda x: x IS NOT NULL) AS by_hour
        FROM wages
    )
)
UNPIVOT (applies FOR fault IN (negative_figure, annual_percentiles_fall, hourly_percentiles_fall, means_disagree))
WHERE applies
