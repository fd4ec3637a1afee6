SELECT table_name,
       CASE WHEN masked IS NULL THEN 'missing' WHEN regexp_full_match(masked, '\d\d-\d{4}(\.\d\d)?') THEN 'valid'
            WHEN regexp_full_match(bare, '\d\d-\d{4}(\.\d\d)?') THEN 'padded' ELSE 'malformed' END AS status,
       count(*) AS row_count, count(DISTINCT masked) AS distinct_codes, min(masked) AS example
FROM cells WHERE column_name IN ('occ_code', 'onet_soc_code') GROUP BY ALL
