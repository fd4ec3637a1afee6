SELECT table_name, column_name, count(*) AS row_count, count(*) - count(masked) AS missing_count,
       missing_count / row_count AS missing_share, count(DISTINCT masked) AS distinct_count,
       count(number) AS numeric_count,
       CASE WHEN count(masked) = 0 THEN 'empty' WHEN count(number) = count(masked) THEN 'numeric'
            WHEN count(number) = 0 THEN 'text' ELSE 'mixed' END AS kind
FROM cells GROUP BY table_name, column_name
