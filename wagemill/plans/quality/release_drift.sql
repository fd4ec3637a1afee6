WITH shared AS (
    SELECT is_new, area, prim_state, naics, occ_code, occ_title, o_group, annual, hourly,
           (COLUMNS('emp|mean|median') + 0)::VARCHAR
    FROM releases
),
long AS (
    SELECT *, regexp_matches(column_name, 'emp|mean|median') AS is_measure
    FROM shared UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (is_new))))
),
shares AS (
    SELECT column_name, is_measure, if(is_measure, NULL, cell) AS text, if(is_measure, cell, NULL)::DOUBLE AS number,
           sum((NOT is_new)::INT) / nullif(sum(sum((NOT is_new)::INT)) OVER (PARTITION BY column_name), 0) AS before,
           sum(is_new::INT) / nullif(sum(sum(is_new::INT)) OVER (PARTITION BY column_name), 0) AS after,
           NOT bool_or(is_new) AS gone, bool_and(is_new) AS added
    FROM long WHERE cell IS NOT NULL GROUP BY column_name, is_measure, text, number
),
moves AS (
    SELECT column_name, if(is_measure, max(abs(so_far)), sum(abs(before - after)) / 2) AS distance,
           sum(gone::INT) AS gone, sum(added::INT) AS added
    FROM (SELECT *, sum(before - after) OVER (PARTITION BY column_name ORDER BY number) AS so_far FROM shares)
    GROUP BY column_name, is_measure
)
SELECT column_name, avg((cell IS NULL)::INT) FILTER (NOT is_new) AS old_null_share,
       avg((cell IS NULL)::INT) FILTER (is_new) AS new_null_share, distance,
       if(is_measure, NULL, coalesce(gone, 0))::BIGINT AS values_gone,
       if(is_measure, NULL, coalesce(added, 0))::BIGINT AS values_added
FROM long LEFT JOIN moves USING (column_name) GROUP BY column_name, is_measure, distance, gone, added
