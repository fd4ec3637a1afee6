SELECT table_name, column_name, side,
       row_number() OVER (PARTITION BY table_name, column_name, side ORDER BY if(side = 'lowest', number, -number))::INT
           AS value_rank,
       number AS "value", count(*) AS value_count
FROM (SELECT *, unnest(['lowest', 'highest']) AS side FROM cells WHERE is_measure AND number IS NOT NULL)
GROUP BY table_name, column_name, side, number QUALIFY value_rank <= 5
