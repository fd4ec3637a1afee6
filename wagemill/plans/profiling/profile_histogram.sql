WITH ranges AS (
    SELECT table_name, column_name, min(number) AS lo, max(number) AS hi
    FROM cells WHERE is_measure AND number IS NOT NULL GROUP BY table_name, column_name
),
counted AS (
    SELECT table_name, column_name, if(lo = hi, 1, least(1 + floor((50 * (number - lo)) / (hi - lo)), 50)) AS bin_no,
           count(*) AS n
    FROM cells JOIN ranges USING (table_name, column_name) WHERE number IS NOT NULL GROUP BY ALL
),
bins AS (SELECT *, unnest(generate_series(1, if(lo = hi, 1, 50)))::INTEGER AS bin_no FROM ranges)
SELECT table_name, column_name, bins.bin_no, lo + (bins.bin_no - 1) * (hi - lo) / 50 AS lower_bound,
       lo + bins.bin_no * (hi - lo) / 50 AS upper_bound, coalesce(n, 0) AS value_count
FROM bins LEFT JOIN counted USING (table_name, column_name, bin_no)
