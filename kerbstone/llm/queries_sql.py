"""DuckDB queries for the corpus reports expressible in SQL, over views named after the tables."""

import string


def _ascii_lower(expr: str) -> str:
    return f"translate({expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


_TEXT = "coalesce(text, '')"
_WORDS = (
    rf"regexp_extract_all({_ascii_lower(_TEXT)}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_LINE_KEY = _ascii_lower(
    r"regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g')"
)

EXACT_DUPLICATES = f"""
SELECT doc_id,
       max(doc_id) OVER same_text AS keep_id,
       count(*) OVER same_text AS group_size,
       doc_id = max(doc_id) OVER same_text AS kept,
       sha256({_TEXT}) AS text_sha256
FROM documents
WINDOW same_text AS (PARTITION BY {_TEXT})
"""

REPEATED_LINES = f"""
WITH split AS (SELECT doc_id, string_split({_TEXT}, chr(10)) AS parts FROM documents),
lines AS (
    SELECT doc_id, unnest(parts) AS line, unnest(range(len(parts))) AS line_no FROM split
),
keyed AS (SELECT *, {_LINE_KEY} AS line_key FROM lines),
frequent AS (
    SELECT line_key, true AS goes FROM keyed
    WHERE line_key != '' GROUP BY line_key HAVING count(DISTINCT doc_id) >= 10
)
SELECT doc_id,
       count(*) AS n_lines,
       count(goes) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (goes IS NULL), ''))
           AS kept_sha256
FROM keyed LEFT JOIN frequent USING (line_key)
GROUP BY doc_id
"""

BENCHMARK_OVERLAP = f"""
WITH docs AS (SELECT doc_id, {_WORDS} AS words FROM documents),
items AS (
    SELECT item_id::VARCHAR AS item_id, words, least(len(words), 13) AS width
    FROM (SELECT item_id, {_WORDS} AS words FROM benchmark) WHERE len(words) > 0
),
windows AS (
    SELECT item_id, width, unnest(
        [array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]
    ) AS phrase
    FROM items
),
doc_words AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs),
phrases AS (
    SELECT doc_id, place, width, string_agg(word, ' ') OVER (
        PARTITION BY doc_id, width ORDER BY place ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING
    ) AS phrase
    FROM doc_words, (SELECT DISTINCT width FROM items)
),
hits AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, list_sort(list(DISTINCT item_id)) AS ids
    FROM (
        SELECT doc_id, item_id, unnest(range(place, place + width)) AS hit
        FROM phrases JOIN windows USING (width, phrase)
    )
    GROUP BY doc_id
)
SELECT doc_id,
       len(words) AS n_words,
       coalesce(hits.n_hit, 0) AS n_hit,
       coalesce(len(ids), 0) AS n_items,
       sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""
