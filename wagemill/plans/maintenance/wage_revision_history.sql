SELECT revision_id, area, naics, occ_code, (row_number() OVER estimate)::INTEGER AS version_no,
       prim_state, tot_emp, a_mean, h_mean,
       revised_at AS valid_from, lead(revised_at) OVER estimate AS valid_to, valid_to IS NULL AS is_current
FROM keyed_revisions
WINDOW estimate AS (PARTITION BY area, naics, occ_code ORDER BY revised_at, revision_id)
QUALIFY NOT withdrawn
