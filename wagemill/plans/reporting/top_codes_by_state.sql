SELECT prim_state, place::INTEGER AS wage_rank, code AS onet_soc_code, wage AS avg_annual_mean_wage
FROM ranked_codes WHERE place <= 10
