SELECT table_name, column_name, count(number) AS value_count, count(*) FILTER (number = 0) AS zero_count,
       count(*) FILTER (number < 0) AS negative_count, min(number) AS min_value, max(number) AS max_value,
       avg(number) AS mean_value, stddev_samp(number) AS stddev,
       if(min_value < max_value, avg(deviation ** 3) / avg(deviation ** 2) ** 1.5, NULL) AS skewness,
       if(min_value < max_value, avg(deviation ** 4) / avg(deviation ** 2) ** 2 - 3, NULL) AS kurtosis
FROM (
    SELECT *, number - avg(number) OVER (PARTITION BY table_name, column_name) AS deviation FROM cells WHERE is_measure
)
GROUP BY table_name, column_name
