SELECT * FROM merged_estimates
