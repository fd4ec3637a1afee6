WITH categories AS (
    SELECT * FROM cells
    WHERE masked IS NOT NULL AND bare <> ''
      AND column_name IN ('prim_state', 'naics', 'o_group', 'annual', 'hourly',
                          'element_id', 'scale_id', 'recommend_suppress', 'not_relevant', 'domain_source')
),
observed AS (
    SELECT table_name, a.column_name AS column_a, b.column_name AS column_b, a.bare AS x, b.bare AS y, count(*) AS n
    FROM categories a JOIN categories b USING (table_name, row_id) WHERE a.column_name < b.column_name GROUP BY ALL
),
expected AS (
    SELECT *, sum(n) OVER (PARTITION BY column_a, column_b, x) * sum(n) OVER (PARTITION BY column_a, column_b, y)
              / sum(n) OVER (PARTITION BY column_a, column_b) AS e
    FROM observed
)
-- A combination that never occurs adds its expected count to chi-squared.
SELECT table_name, column_a, column_b, sum(n)::BIGINT AS pair_count,
       sqrt(greatest(sum((n - e) ** 2 / e) + sum(n) - sum(e), 0) / sum(n)
            / nullif(least(count(DISTINCT x), count(DISTINCT y)) - 1, 0)) AS cramers_v
FROM expected GROUP BY table_name, column_a, column_b
