SELECT table_name, column_name, count(number) AS value_count,
       quantile_cont(number, 0.05) AS p05, quantile_cont(number, 0.25) AS p25, quantile_cont(number, 0.5) AS p50,
       quantile_cont(number, 0.75) AS p75, quantile_cont(number, 0.95) AS p95, p75 - p25 AS iqr, mad(number) AS mad
FROM cells WHERE is_measure GROUP BY table_name, column_name
