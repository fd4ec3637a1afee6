SELECT table_name, column_name, count(masked) AS value_count, min(length(masked))::INTEGER AS min_length,
       max(length(masked))::INTEGER AS max_length, avg(length(masked)) AS mean_length,
       coalesce(sum(len(regexp_extract_all(masked, '\pL'))), 0)::BIGINT AS letters,
       coalesce(sum(len(regexp_extract_all(masked, '\p{Nd}'))), 0)::BIGINT AS digits,
       coalesce(sum(len(regexp_extract_all(masked, '[\pZ\t-\r\x85]'))), 0)::BIGINT AS spaces,
       coalesce(sum(length(masked)), 0)::BIGINT - letters - digits - spaces AS "others",
       coalesce(sum(len(regexp_extract_all(masked, '[^\x00-\x7f]'))), 0)::BIGINT AS non_ascii,
       coalesce(sum(len(regexp_extract_all(masked, '[\pL\p{Nd}]+'))), 0)::BIGINT AS words
FROM cells WHERE NOT is_measure GROUP BY table_name, column_name
