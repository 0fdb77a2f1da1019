"""DuckDB statements that say what some corpus queries return. The tests compare the two."""

import string

_LOWERCASE_TEXT_SQL = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_NORMALIZED_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

CONTAMINATION_SQL = f"""
WITH docs AS (SELECT doc_id, {_NORMALIZED_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id, {_NORMALIZED_WORDS_SQL} AS words, least(len(words), 10) AS n FROM benchmark),
windows AS (
    SELECT item_id, unnest([array_to_string(words[i : i + n - 1], ' ')
                            FOR i IN generate_series(1, len(words) - n + 1)]) AS passage
    FROM items WHERE n > 0),
stretches AS (
    SELECT doc_id, n, unnest(generate_series(1, len(words) - n + 1)) AS first_word,
           unnest([array_to_string(words[i : i + n - 1], ' ')
                   FOR i IN generate_series(1, len(words) - n + 1)]) AS passage
    FROM (SELECT *, unnest((SELECT list(DISTINCT n) FROM items WHERE n > 0)) AS n FROM docs)),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM (SELECT doc_id, item_id::VARCHAR AS item, unnest(range(first_word, first_word + n)) AS word
          FROM stretches JOIN windows USING (passage))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

DOCUMENT_MEASURES_SQL = f"""
WITH docs AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '{_WORD_PATTERN}') AS words,
           [line FOR line IN split(body, chr(10)) IF regexp_matches(line, '{_WORD_PATTERN}')] AS lines
    FROM documents),
windows AS (
    SELECT doc_id, place,
           word || ' ' || lead(word) OVER own || ' ' || lead(word, 2) OVER own AS gram
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs)
    WINDOW own AS (PARTITION BY doc_id ORDER BY place)),
repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS n
    FROM (SELECT doc_id, place + unnest([0, 1, 2]) AS covered
          FROM (FROM windows WHERE gram IS NOT NULL
                QUALIFY count(*) OVER (PARTITION BY doc_id, gram) > 1))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM docs LEFT JOIN repeats USING (doc_id)
"""
