SELECT soc_major_group,
       row_number() OVER (PARTITION BY soc_major_group ORDER BY round(avg(importance), 6) DESC, element_id)::INTEGER
           AS skill_rank,
       element_id, count(*) AS code_count, avg(importance) AS mean_importance
FROM (SELECT *, left(occ_code, 2) AS soc_major_group FROM importances)
GROUP BY soc_major_group, element_id QUALIFY skill_rank <= 5
