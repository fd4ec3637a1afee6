WITH ranked AS (
    SELECT table_name, column_name, row_id,
           if(number IS NULL, NULL, rank() OVER (PARTITION BY table_name, column_name ORDER BY number)
                                    + (count(*) OVER (PARTITION BY table_name, column_name, number) - 1) / 2) AS place
    FROM cells WHERE is_measure
)
SELECT table_name, a.column_name AS column_a, b.column_name AS column_b, count(a.place + b.place) AS pair_count,
       nullif(corr(a.place, b.place), 'nan'::DOUBLE) AS rank_correlation
FROM ranked a JOIN ranked b USING (table_name, row_id)
WHERE a.column_name < b.column_name
GROUP BY ALL
