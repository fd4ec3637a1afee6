SELECT occ_code, count(*) AS title_count, sum(n)::BIGINT AS row_count, min(occ_title) AS smallest_title,
       first(occ_title ORDER BY n DESC, occ_title) AS usual_title, max(n) AS usual_rows
FROM (SELECT occ_code, occ_title, count(*) AS n FROM wages WHERE occ_code || occ_title IS NOT NULL GROUP BY ALL)
GROUP BY occ_code HAVING title_count > 1
