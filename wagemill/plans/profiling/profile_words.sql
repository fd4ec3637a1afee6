SELECT table_name, column_name,
       row_number() OVER (PARTITION BY table_name, column_name ORDER BY count(*) DESC, word)::INTEGER AS word_rank,
       word, count(*) AS occurrences, count(DISTINCT row_id) AS row_count
FROM (
    SELECT table_name, column_name, row_id, unnest(regexp_extract_all(masked, '[\pL\p{Nd}]+')) AS word
    FROM cells WHERE column_name IN ('area_title', 'occ_title', 'footnote', 'title', 'element_name')
)
GROUP BY table_name, column_name, word QUALIFY word_rank <= 20
