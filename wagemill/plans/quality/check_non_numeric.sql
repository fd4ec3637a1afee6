SELECT column_name, bare AS token, count(*) AS row_count
FROM cells WHERE table_name = 'wage_estimates' AND is_measure AND masked IS NOT NULL AND bare <> '' AND number IS NULL
GROUP BY ALL
