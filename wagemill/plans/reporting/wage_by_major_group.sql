SELECT code AS soc_major_group, wage AS avg_annual_mean_wage FROM ranked_groups WHERE prim_state = 'md'
