SELECT missing_columns,
       len(list_filter(split(missing_columns, ','), lambda name: name <> ''))::INTEGER AS missing_count,
       count(*) AS row_count, count(*) / sum(count(*)) OVER () AS share
FROM (
    SELECT concat_ws(',', *COLUMNS(*)) AS missing_columns
    FROM (
        SELECT CASE WHEN COLUMNS(*) IS NULL THEN alias(COLUMNS(*)) END
        FROM (SELECT COLUMNS('emp|jobs|pct|mean|median') FROM wages)
    )
)
GROUP BY missing_columns
