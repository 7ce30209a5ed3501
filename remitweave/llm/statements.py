"""DuckDB SQL reference implementations of selected jobs, using the same input tables."""

_WORDS_CTE = r"""
WITH split AS (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), numbered AS (
    SELECT row_no, doc_id, len(words) AS n_words,
           unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split
)"""

SUBSTRING_DEDUP_SQL = rf"""{_WORDS_CTE}, windows AS (
    SELECT *, place + 49 <= n_words AS whole,
           md5(string_agg(word, ' ') OVER (
               PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING
           )) AS passage
    FROM numbered
), judged AS (
    SELECT *, whole AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS repeated FROM windows
), marked AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY row_no ORDER BY place ROWS 49 PRECEDING) AS gone
    FROM judged
)
SELECT split.doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM split LEFT JOIN marked USING (row_no)
GROUP BY row_no, split.doc_id
"""

BASE_QUALITY_METRICS_SQL = rf"""{_WORDS_CTE}, windows AS (
    SELECT *, place + 7 <= n_words AS whole,
           string_agg(word, ' ') OVER (
               PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING
           ) AS passage
    FROM numbered
), judged AS (
    SELECT *, whole AND count(*) OVER (PARTITION BY row_no, passage) > 1 AS repeated FROM windows
), marked AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY row_no ORDER BY place ROWS 7 PRECEDING) AS hit
    FROM judged
), lined AS (
    SELECT *, list_filter(
        string_split(text, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')
    ) AS lines
    FROM split
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(hits, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM lined
LEFT JOIN (SELECT row_no, count(*) AS hits FROM marked WHERE hit GROUP BY row_no) USING (row_no)
"""

_TERMS_EXPR = r"""regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
    )"""

TOP_DOCUMENTS_SQL = f"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, {_TERMS_EXPR} AS terms
    FROM documents WHERE len(terms) > 0
), totals AS (
    SELECT count(*) AS documents, sum(len(terms))::BIGINT AS length FROM split
), postings AS MATERIALIZED (
    SELECT row_no, doc_id, n, term, count(*) AS tf
    FROM (SELECT row_no, doc_id, len(terms) AS n, unnest(terms) AS term FROM split) GROUP BY ALL
), weights AS (
    SELECT term, floor(1000 * ln((2 * documents + 2) / (2 * count(*) + 1)))::BIGINT AS weight
    FROM postings, totals GROUP BY term, documents
), items AS MATERIALIZED (
    SELECT row_number() OVER () AS item_no, item_id, {_TERMS_EXPR} AS terms FROM benchmark
), scores AS (
    SELECT item_no, item_id, row_no, doc_id, sum(
        weight * ((1000000000 * tf) // (1000 * tf + 8 * (25 + (75 * n * documents) // length)))
    )::BIGINT AS score
    FROM (SELECT item_no, item_id, unnest(terms) AS term FROM items)
    JOIN weights USING (term) JOIN postings USING (term), totals
    GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_no ORDER BY score DESC, doc_id)::INT AS rank,
       doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""

FILTER_INTERACTIONS_SQL = r"""
WITH RECURSIVE letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter
), orders AS (
    SELECT '' AS filter_order
    UNION ALL
    SELECT filter_order || letter FROM orders, letters WHERE NOT contains(filter_order, letter)
), steps AS (
    SELECT filter_order, step::INT AS step, filter_order[step] AS letter,
           string_split(left(filter_order, step - 1), '') AS earlier
    FROM orders, range(1, 6) AS numbers(step) WHERE length(filter_order) = 5
), split AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS MATERIALIZED (
    SELECT part, list_distinct([
               CASE WHEN len(words) < 50 THEN 'A' END,
               CASE WHEN 100 * len(list_distinct(words)) < 65 * len(words) THEN 'B' END,
               CASE WHEN 100 * len(regexp_extract_all(body, '[A-Z]')) > 5 * length(body)
                    THEN 'C' END,
               CASE WHEN regexp_matches(body, '[#$%&*|]') THEN 'D' END,
               CASE WHEN min(doc_id) OVER (PARTITION BY body) < doc_id THEN 'E' END
           ]) AS failed,
           doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
           doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic
    FROM split
), walked AS (
    SELECT *, list_contains(failed, letter) AS fails, list_has_any(failed, earlier) AS gone
    FROM judged, steps
), counted AS (
    SELECT part, filter_order, step, letter,
           count(*) FILTER (NOT fails AND NOT gone) AS kept,
           count(*) FILTER (fails AND NOT gone) AS removed,
           count(*) FILTER (fails AND gone) AS redundant,
           count(*) FILTER (fails AND len(failed) = 1) AS unique_fails,
           count(*) FILTER (fails AND NOT gone AND good) AS good_lost,
           count(*) FILTER (fails AND NOT gone AND toxic) AS toxic_lost
    FROM walked GROUP BY ALL
)
SELECT * EXCLUDE (letter), sum(removed) OVER (PARTITION BY part, letter)::BIGINT AS shapley,
       letter AS "filter"
FROM counted
"""
