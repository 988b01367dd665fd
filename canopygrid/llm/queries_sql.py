"""DuckDB equivalents of the reports in ``queries`` that can be expressed in plain SQL."""

TEXTS_WITHOUT_REPEATED_PASSAGES = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n
    FROM split
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING) AS passage
    FROM placed
), counted AS (
    SELECT *, place + 34 <= n AND count(*) OVER (PARTITION BY passage) > 1 AS repeats FROM windows
), judged AS (
    SELECT doc_id, word, place,
           bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed
    FROM counted
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""

TEXTS_WITHOUT_REPEATED_LINES = r"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), placed AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM placed
), judged AS (
    SELECT *,
           line_key != '' AND count(DISTINCT doc_id) OVER (PARTITION BY line_key) >= 10 AS dropped
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged
GROUP BY doc_id
"""

BENCHMARK_LEAKS = r"""
WITH split AS (
    SELECT is_item, id, regexp_extract_all(lower(text), '[\p{L}\p{N}]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), sets AS (
    SELECT is_item, id, list_sort(list_distinct(
        [array_to_string(words[place : place + 4], ' ') FOR place IN range(1, len(words) - 3)]
    )) AS shingles
    FROM split
), items AS (
    SELECT min(id) AS item_id, shingles FROM sets WHERE is_item GROUP BY shingles
)
SELECT doc_id, item_id, n_shingles, count(*) AS n_shared, count(*) / n_shingles AS containment
FROM (SELECT id AS doc_id, unnest(shingles) AS shingle FROM sets WHERE NOT is_item)
JOIN (SELECT item_id, len(shingles) AS n_shingles, unnest(shingles) AS shingle FROM items)
    USING (shingle)
GROUP BY doc_id, item_id, n_shingles
HAVING containment >= 0.8
"""
