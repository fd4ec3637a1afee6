-- The input tables in the forms that the jobs read: lowered (lower-cased), masked (missing cells null),
-- text (also stripped, with blanks null) and, without a suffix, cleaned (also with measures as numbers).
WITH
wages_lowered AS (SELECT lower(COLUMNS(*)) FROM wage_estimates),
wages_masked AS (
    SELECT CASE WHEN COLUMNS(*) NOT IN ('', 'n/a', 'nan', '-nan', 'null') THEN COLUMNS(*) END FROM wages_lowered
),
wages_text AS (
    SELECT nullif(regexp_replace(COLUMNS(*), '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'), '')
    FROM wages_masked
),
wages AS (
    SELECT area, area_title, prim_state, naics, occ_code, occ_title, o_group, annual, hourly,
           CASE WHEN regexp_full_match(COLUMNS('emp|jobs|pct|mean|median'), '[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?')
                     AND isfinite(TRY_CAST(COLUMNS('emp|jobs|pct|mean|median') AS DOUBLE))
                THEN TRY_CAST(COLUMNS('emp|jobs|pct|mean|median') AS DOUBLE) END
    FROM wages_text
),
skills_lowered AS (SELECT lower(COLUMNS(*)) FROM skill_ratings),
skills_masked AS (
    SELECT CASE WHEN COLUMNS(*) NOT IN ('', 'n/a', 'nan', '-nan', 'null') THEN COLUMNS(*) END FROM skills_lowered
),
skills_text AS (
    SELECT nullif(regexp_replace(COLUMNS(*), '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'), '')
    FROM skills_masked
),
skills AS (
    SELECT onet_soc_code, title, element_id, element_name, scale_id, rating_date,
           CASE WHEN regexp_full_match(rating_date, '(0[1-9]|1[0-2])/\d{4}')
                THEN try_strptime(rating_date, '%m/%Y')::DATE END AS rating_month,
           CASE WHEN regexp_full_match(COLUMNS('value|sample|error|bound'), '[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?')
                     AND isfinite(TRY_CAST(COLUMNS('value|sample|error|bound') AS DOUBLE))
                THEN TRY_CAST(COLUMNS('value|sample|error|bound') AS DOUBLE) END
    FROM skills_text
),
revisions_text AS (
    SELECT DISTINCT revision_id, revised_at, received_at, withdrawn,
           CASE WHEN lower(COLUMNS('area|naics|code|state|emp|mean')) NOT IN ('n/a', 'nan', '-nan', 'null')
                THEN nullif(regexp_replace(lower(COLUMNS('area|naics|code|state|emp|mean')),
                                           '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'), '') END
    FROM wage_revisions
),
revisions AS (
    SELECT * EXCLUDE (tot_emp, a_mean, h_mean),
           CASE WHEN regexp_full_match(COLUMNS('emp|mean'), '[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?')
                     AND isfinite(TRY_CAST(COLUMNS('emp|mean') AS DOUBLE))
                THEN TRY_CAST(COLUMNS('emp|mean') AS DOUBLE) END
    FROM revisions_text
),
next_text AS (
    SELECT CASE WHEN lower(COLUMNS(*)) NOT IN ('n/a', 'nan', '-nan', 'null')
                THEN nullif(regexp_replace(lower(COLUMNS(*)),
                                           '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'), '') END
    FROM (SELECT * EXCLUDE (release_year) FROM next_wage_estimates WHERE release_year = 2025)
),
next_wages AS (
    SELECT area, prim_state, naics, occ_code, occ_title, o_group, annual, hourly,
           CASE WHEN regexp_full_match(COLUMNS('emp|mean|median'), '[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?')
                     AND isfinite(TRY_CAST(COLUMNS('emp|mean|median') AS DOUBLE))
                THEN TRY_CAST(COLUMNS('emp|mean|median') AS DOUBLE) END
    FROM next_text
),
releases AS (SELECT false AS is_new, * FROM wages UNION ALL BY NAME SELECT true AS is_new, * FROM next_wages),
-- The detailed rows of both releases, each with the occupation that the crosswalk puts it in.
release_rows AS (
    WITH RECURSIVE
    used AS (SELECT * FROM releases WHERE o_group = 'detailed' AND regexp_full_match(occ_code, '\d\d-\d{4}')),
    listed AS (
        SELECT * FROM (
            SELECT regexp_replace(COLUMNS('code'), '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g')
            FROM code_crosswalk
        )
        WHERE regexp_full_match(old_code, '\d\d-\d{4}') AND regexp_full_match(new_code, '\d\d-\d{4}')
    ),
    recoded AS (
        SELECT false || old_code AS a, true || new_code AS b FROM listed
        UNION SELECT false || occ_code, true || occ_code FROM used
        WHERE NOT is_new AND occ_code NOT IN (SELECT old_code FROM listed)
    ),
    reached AS (
        SELECT is_new || occ_code AS node, is_new || occ_code AS other FROM used
        UNION SELECT node, b FROM reached JOIN (FROM recoded UNION SELECT b, a FROM recoded) ON other = a
    )
    SELECT * FROM used JOIN (SELECT node, min(other) AS occupation FROM reached GROUP BY node)
        ON node = is_new || occ_code
),
-- The links between well-formed child codes.
links AS (
    SELECT * FROM (
        SELECT regexp_replace(lower(COLUMNS('code|tier')),
                              '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g')
        FROM related_occupations
    )
    WHERE regexp_full_match(onet_soc_code, '\d\d-\d{4}\.\d\d') AND regexp_full_match(related_code, '\d\d-\d{4}\.\d\d')
),
-- One row per cell of both raw tables, in each of its forms.
cells AS (
    SELECT *,
           regexp_matches(column_name, 'emp|jobs|pct|mean|median|value|sample|error|bound') AS is_measure,
           CASE WHEN lowered NOT IN ('', 'n/a', 'nan', '-nan', 'null') THEN lowered END AS masked,
           regexp_replace(lowered, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g') AS bare,
           CASE WHEN regexp_full_match(bare, '[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?')
                     AND isfinite(TRY_CAST(bare AS DOUBLE))
                THEN TRY_CAST(bare AS DOUBLE) END AS number
    FROM (
        SELECT 'wage_estimates' AS table_name, *
        FROM (SELECT row_number() OVER () AS row_id, * FROM wages_lowered)
        UNPIVOT INCLUDE NULLS (lowered FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
        UNION ALL
        SELECT 'skill_ratings', *
        FROM (SELECT row_number() OVER () AS row_id, * FROM skills_lowered)
        UNPIVOT INCLUDE NULLS (lowered FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
    )
),
detailed AS (
    SELECT * FROM wages
    WHERE o_group = 'detailed' AND regexp_full_match(occ_code, '\d\d-\d{4}') AND prim_state IS NOT NULL
),
collapsed AS (
    SELECT occ_code, prim_state, min(occ_title) AS occ_title, count(*) AS row_count,
           avg(COLUMNS('^(tot_emp|jobs_1000|mean_prse|a_.*|h_.*)$'))
    FROM wages GROUP BY occ_code, prim_state
),
-- Every skill row of the importance scale, with its parent's figures in each state.
skill_wages AS (
    SELECT onet_soc_code, title, element_id, element_name, scale_id, collapsed.*,
           nullif(regexp_extract(onet_soc_code, '^(\d\d)-', 1), '') AS soc_major_group
    FROM skills_lowered JOIN collapsed ON occ_code = split_part(onet_soc_code, '.', 1)
    WHERE scale_id = 'im' AND onet_soc_code IS NOT NULL AND prim_state IS NOT NULL
),
ranked_groups AS (
    SELECT prim_state, soc_major_group AS code, count(*) AS view_rows, avg(a_mean) AS wage,
           row_number() OVER (PARTITION BY prim_state ORDER BY round(avg(a_mean), 4) DESC, soc_major_group) AS place
    FROM skill_wages WHERE soc_major_group IS NOT NULL GROUP BY prim_state, soc_major_group
),
ranked_codes AS (
    SELECT prim_state, onet_soc_code AS code, count(*) AS view_rows, avg(a_mean) AS wage,
           row_number() OVER (PARTITION BY prim_state ORDER BY round(avg(a_mean), 4) DESC, onet_soc_code) AS place
    FROM skill_wages GROUP BY prim_state, onet_soc_code
),
pay AS (
    SELECT occ_code, sum(a_mean * tot_emp) / sum(tot_emp) AS pay
    FROM wages WHERE a_mean > 0 AND tot_emp > 0 GROUP BY occ_code
),
importances AS (
    SELECT onet_soc_code, left(onet_soc_code, 7) AS occ_code, element_id, avg(data_value) AS importance
    FROM skills
    WHERE scale_id = 'im' AND regexp_full_match(onet_soc_code, '\d\d-\d{4}\.\d\d')
      AND element_id IS NOT NULL AND data_value IS NOT NULL
    GROUP BY onet_soc_code, element_id
),
keyed_revisions AS (SELECT * FROM revisions WHERE area || naics || occ_code IS NOT NULL),
latest_revisions AS (
    SELECT * FROM keyed_revisions
    QUALIFY row_number() OVER (PARTITION BY area, naics, occ_code ORDER BY revised_at DESC, revision_id DESC) = 1
),
base_estimates AS (
    SELECT area, naics, occ_code, min(prim_state) AS prim_state,
           avg(tot_emp) AS tot_emp, avg(a_mean) AS a_mean, avg(h_mean) AS h_mean
    FROM wages WHERE area || naics || occ_code IS NOT NULL GROUP BY area, naics, occ_code
),
merged_estimates AS (
    SELECT *, NULL::BIGINT AS revision_id FROM base_estimates ANTI JOIN latest_revisions USING (area, naics, occ_code)
    UNION ALL
    SELECT area, naics, occ_code, prim_state, tot_emp, a_mean, h_mean, revision_id
    FROM latest_revisions WHERE NOT withdrawn
)
