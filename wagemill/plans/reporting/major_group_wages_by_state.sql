SELECT prim_state, code AS soc_major_group, view_rows, wage AS avg_annual_mean_wage FROM ranked_groups
