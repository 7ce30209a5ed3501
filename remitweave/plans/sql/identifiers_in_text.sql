-- Every reading of the identifiers in each reference and note.
-- DuckDB's own \b, \d and \s know ASCII only, so they are spelt out.
SELECT
    text,
    'INV-' || coalesce(
        regexp_extract_all(text, '(?i)(?:^|[^\pL\pN_])INV-?(\p{Nd}{8})(?:[^\pL\pN_]|$)', 1)[1],
        regexp_extract_all(
            text,
            '(?i)(?:^|[^\pL\pN_])invoice[\t-\r\x1c-\x1f\x85\pZ]+(\p{Nd}{8})(?:[^\pL\pN_]|$)', 1
        )[1]
    ) AS quoted_invoice_id,
    regexp_extract_all(text, 'PO-\p{Nd}{8}')[1] AS quoted_po,
    'INV-' || regexp_extract_all(text, '(?i)(?:^|[^\pL\pN_])INV-?(\p{Nd}{8})(?:\P{Nd}|$)', 1)[1]
        AS suffixed_id,
    regexp_extract_all(text, '(?i)(?:^|[^\pL\pN_])(invoice)(?:[^\pL\pN_]|$)', 1)[1] AS invoice_word,
    regexp_extract_all(text, '(?:^|\P{Nd})(\p{Nd}{8})(?:\P{Nd}|$)', 1)[1] AS isolated_digits
FROM (SELECT reference AS text FROM payments UNION SELECT text FROM notes)
