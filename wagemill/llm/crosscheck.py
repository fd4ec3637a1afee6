"""DuckDB reference queries for validating three operators against a second engine.

The queries read a `documents` table with unique IDs, compare words instead of hashes, and are not designed to scale.
"""

_WORDS_SQL = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"

LM_SCORES_SQL = f"""
WITH split AS (SELECT doc_id, {_WORDS_SQL.format("lower(text)")} AS words FROM documents),
flat AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
ngrams AS (
    SELECT *, lag(word) OVER text || ' ' || word AS bigram,
        lag(word, 2) OVER text || ' ' || lag(word) OVER text || ' ' || word AS trigram
    FROM flat WINDOW text AS (PARTITION BY doc_id ORDER BY place)),
counted AS (
    SELECT doc_id, place,
        count(*) OVER () - count(*) OVER (PARTITION BY doc_id) AS c0,
        count(*) OVER (PARTITION BY word) - count(*) OVER (PARTITION BY word, doc_id) AS c1,
        count(bigram) OVER (PARTITION BY bigram) - count(bigram) OVER (PARTITION BY bigram, doc_id) AS c2,
        count(trigram) OVER (PARTITION BY trigram) - count(trigram) OVER (PARTITION BY trigram, doc_id) AS c3
    FROM ngrams),
scored AS (
    SELECT doc_id, c1, (place > 2 AND c3 = 0)::INT + (place > 1 AND c2 = 0)::INT AS backoffs,
        CASE WHEN c3 > 0 THEN c3 / lag(c2) OVER text WHEN c2 > 0 THEN c2 / lag(c1) OVER text
            ELSE (c1 + 1) / (c0 + 1) END AS ratio
    FROM counted WINDOW text AS (PARTITION BY doc_id ORDER BY place))
SELECT doc_id, count(ratio) AS n_words, count(*) FILTER (c1 = 0) AS n_unseen,
    coalesce(sum(backoffs), 0)::BIGINT AS n_backoffs,
    coalesce(sum(log10(ratio * pow(0.4, backoffs))), 0) AS log10_score,
    pow(10, -log10_score / nullif(n_words, 0)) AS perplexity
FROM split LEFT JOIN scored USING (doc_id) GROUP BY doc_id
"""

SUBSTRING_DEDUP_SQL = f"""
WITH split AS (SELECT doc_id, {_WORDS_SQL.format("text")} AS words FROM documents),
flat AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
passages AS (
    SELECT *, if(count(*) OVER ahead = 13, string_agg(word, ' ') OVER ahead, NULL) AS passage
    FROM flat WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)),
repeats AS (SELECT *, passage IS NOT NULL AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS seen FROM passages),
marked AS (SELECT *, bool_or(seen) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed FROM repeats)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM split LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""

_LOWER_ASCII_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

NEAR_DUPLICATES_SQL = f"""
WITH RECURSIVE split AS (SELECT doc_id, {_WORDS_SQL.format(_LOWER_ASCII_SQL)} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM split WHERE len(words) > 0),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))),
reached AS (
    SELECT doc_id, doc_id AS other FROM split
    UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id)
SELECT doc_id,
    (SELECT count(*) FROM shingles WHERE shingles.doc_id = split.doc_id) AS n_shingles,
    (SELECT min(other) FROM reached WHERE reached.doc_id = split.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = split.doc_id) AS n_links
FROM split
"""
