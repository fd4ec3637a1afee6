SELECT table_name, column_name, symbol, unicode(symbol) AS code_point,
       CASE WHEN regexp_matches(symbol, '\pL') THEN 'letters' WHEN regexp_matches(symbol, '\p{Nd}') THEN 'digits'
            WHEN regexp_matches(symbol, '[\pZ\t-\r\x85]') THEN 'spaces' ELSE 'others' END AS character_class,
       count(*) AS occurrences
FROM (SELECT table_name, column_name, unnest(string_split(masked, '')) AS symbol FROM cells WHERE NOT is_measure)
GROUP BY table_name, column_name, symbol
