SELECT table_name, column_name, alert, cell_count, cell_count / row_count AS share
FROM (
    SELECT table_name, column_name, count(*) AS row_count,
           if(count(DISTINCT masked) = 1, count(masked), NULL) AS constant,
           if(count(*) > 1 AND count(DISTINCT masked) = count(*), count(*), NULL) AS "unique",
           if(count(masked) < count(*) / 2, count(*) - count(masked), NULL) AS mostly_missing,
           if(is_measure AND count(*) FILTER (number = 0) > count(*) / 100, count(*) FILTER (number = 0), NULL)
               AS many_zeros,
           nullif(count(masked) FILTER (is_measure AND bare <> '' AND number IS NULL), 0) AS non_numeric
    FROM cells GROUP BY table_name, column_name, is_measure
)
UNPIVOT (cell_count FOR alert IN (constant, "unique", mostly_missing, many_zeros, non_numeric))
