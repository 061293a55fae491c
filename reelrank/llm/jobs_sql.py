"""Equivalent DuckDB queries for the corpus jobs that can be expressed entirely in SQL."""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT 'document' AS side, doc_id::VARCHAR AS id, text FROM documents
    UNION ALL SELECT 'item', item_id::VARCHAR, text FROM benchmark
), worded AS (
    SELECT side, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS (
    SELECT DISTINCT id AS item, least(len(words), 10) AS width,
        array_to_string(words[first:first + 9], ' ') AS passage
    FROM worded, unnest(range(1, greatest(len(words) - 9, 1) + 1)) AS starts(first)
    WHERE side = 'item' AND len(words) > 0
), passages AS (
    SELECT id, width, unnest(range(1, len(words) + 1)) AS first, unnest(list_transform(
        range(1, len(words) + 1), lambda i: array_to_string(words[i:i + width - 1], ' ')
    )) AS passage
    FROM worded, (SELECT DISTINCT width FROM windows) WHERE side = 'document'
), hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item))) AS items
    FROM (
        SELECT id, item, unnest(range(first, first + width)) AS word
        FROM passages JOIN windows USING (width, passage)
    ) GROUP BY id
)
SELECT id::BIGINT AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (id) WHERE side = 'document'
"""
