"""Simple DuckDB reference queries for testing the corpus jobs that can be expressed in SQL."""

EXACT_DUPLICATES = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text
    FROM documents
)
SELECT doc_id,
       min(doc_id) OVER equal_texts AS keep_id,
       count(*) OVER equal_texts AS group_size,
       doc_id = min(doc_id) OVER equal_texts AS kept,
       sha256(text) AS text_sha256
FROM normalised
WINDOW equal_texts AS (PARTITION BY text)
"""

_WORDS_EXPR = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
)"""

BENCHMARK_CONTAMINATION = f"""
WITH texts AS (SELECT doc_id, {_WORDS_EXPR} AS words FROM documents),
items AS (SELECT item_id, {_WORDS_EXPR} AS words, least(len(words), 10) AS n FROM benchmark),
windows AS (
    SELECT item_id, n,
           unnest([array_to_string(words[i:i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)])
               AS phrase
    FROM items
    WHERE n > 0
),
places AS (
    SELECT doc_id, n, unnest(range(1, len(words) - n + 2)) AS first_word,
           unnest([array_to_string(words[i:i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)])
               AS phrase
    FROM (SELECT *, unnest((SELECT list(DISTINCT n) FROM windows)) AS n FROM texts)
),
hit_words AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(first_word, first_word + n)) AS word
    FROM places JOIN windows USING (n, phrase)
)
SELECT doc_id,
       any_value(n_words) AS n_words,
       count(DISTINCT word) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(word) > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hit_words USING (doc_id)
GROUP BY doc_id
"""
