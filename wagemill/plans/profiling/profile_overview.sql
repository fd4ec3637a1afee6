SELECT table_name, count(DISTINCT row_id) AS row_count, count(DISTINCT column_name)::INTEGER AS column_count,
       count(*) - count(masked) AS missing_cells, missing_cells / count(*) AS missing_share,
       distinct_rows, row_count - distinct_rows AS surplus_rows
FROM cells JOIN (
    SELECT 'wage_estimates' AS table_name, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM wages_masked)
    UNION ALL
    SELECT 'skill_ratings', count(*) FROM (SELECT DISTINCT * FROM skills_masked)
) USING (table_name)
GROUP BY table_name, distinct_rows
