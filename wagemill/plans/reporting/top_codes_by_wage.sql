SELECT code AS onet_soc_code, wage AS avg_annual_mean_wage FROM ranked_codes WHERE prim_state = 'md' AND place <= 10
