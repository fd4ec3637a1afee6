SELECT table_name, a.column_name AS column_a, b.column_name AS column_b,
       nullif(corr((a.number IS NULL)::DOUBLE, (b.number IS NULL)::DOUBLE), 'nan'::DOUBLE) AS correlation
FROM cells a JOIN cells b USING (table_name, row_id)
WHERE a.is_measure AND b.is_measure AND a.column_name < b.column_name
GROUP BY ALL
