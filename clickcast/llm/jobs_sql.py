"""Brute-force DuckDB reference queries used to test the results of the text jobs."""

WORDS_OUTSIDE_REPEATED_WINDOWS_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, word, count(*) OVER ahead = 50 AS is_whole,
        string_agg(word, ' ') OVER ahead AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), repeats AS (
    SELECT doc_id, place, word,
        is_whole AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS is_repeat
    FROM windows
), marked AS (
    SELECT doc_id, place, word,
        bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS goes
    FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (goes) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM texts LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""

CONTAINED_TEST_ITEMS_SQL = r"""
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL SELECT true, item_id, text FROM benchmark
), split AS (
    SELECT is_item, id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words FROM texts
), words AS (
    SELECT is_item, id, len(words) AS n_words, unnest(words) AS word,
        generate_subscripts(words, 1) AS place
    FROM split
), shingles AS (
    SELECT DISTINCT is_item, id, string_agg(word, ' ') OVER (
        PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
    ) AS shingle
    FROM words QUALIFY place <= greatest(n_words - 4, 1)
    UNION
    SELECT is_item, id, string_agg(word, ' ') OVER (
        PARTITION BY id, size ORDER BY place ROWS BETWEEN CURRENT ROW AND size - 1 FOLLOWING
    )
    FROM words, (SELECT DISTINCT len(words) AS size FROM split WHERE is_item)
    WHERE NOT is_item AND size BETWEEN 1 AND 4
), items AS (
    SELECT min(id) AS item_id, len(wanted) AS n_shingles, unnest(wanted) AS shingle
    FROM (
        SELECT id, list(shingle ORDER BY shingle) AS wanted FROM shingles WHERE is_item GROUP BY id
    )
    GROUP BY wanted
), found AS (
    SELECT id AS doc_id, item_id, count(*) / n_shingles AS containment
    FROM shingles JOIN items USING (shingle) WHERE NOT is_item
    GROUP BY id, item_id, n_shingles HAVING 5 * count(*) >= 4 * n_shingles
)
SELECT doc_id, count(containment) > 0 AS contaminated, count(containment) AS n_items,
    first(item_id ORDER BY containment DESC, item_id) AS item_id,
    coalesce(max(containment), 0) AS containment
FROM documents LEFT JOIN found USING (doc_id)
GROUP BY doc_id
"""
