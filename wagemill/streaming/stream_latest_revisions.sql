SELECT area, naics, occ_code, revision_id, revised_at, prim_state, tot_emp, a_mean, h_mean
FROM latest_revisions WHERE NOT withdrawn
