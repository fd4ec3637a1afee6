WITH ordered AS (
    SELECT row_number() OVER (ORDER BY occ_code, prim_state, wages_masked) AS place, count(*) OVER () AS total, *
    FROM wages_masked
)
SELECT 'first' AS section, place::INTEGER AS row_no, * EXCLUDE (place, total) FROM ordered WHERE place <= 10
UNION ALL
SELECT 'last', (place - greatest(total - 10, 0))::INTEGER, * EXCLUDE (place, total)
FROM ordered WHERE place > total - 10
