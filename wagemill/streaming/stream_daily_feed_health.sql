SELECT make_timestamp(epoch_us(revised_at))::DATE AS revised_day, prim_state, count(*) AS revisions,
       count(*) FILTER (withdrawn) AS withdrawals,
       count(*) FILTER (epoch_us(received_at) - epoch_us(revised_at) > 86400e6) AS late,
       count(*) FILTER (regexp_full_match(occ_code, '\d\d-\d{4}') IS NOT TRUE) AS bad_codes,
       count(*) FILTER (NOT withdrawn AND a_mean IS NULL) AS no_wage
FROM revisions GROUP BY ALL
