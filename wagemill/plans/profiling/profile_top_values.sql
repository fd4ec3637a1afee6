SELECT table_name, column_name,
       row_number() OVER (PARTITION BY table_name, column_name ORDER BY n DESC, masked)::INTEGER AS value_rank,
       masked AS cell_value, n AS value_count, share
FROM (
    SELECT table_name, column_name, masked, count(*) AS n,
           count(*) / sum(count(*)) OVER (PARTITION BY table_name, column_name) AS share
    FROM cells GROUP BY table_name, column_name, masked
)
WHERE masked IS NOT NULL QUALIFY value_rank <= 10
