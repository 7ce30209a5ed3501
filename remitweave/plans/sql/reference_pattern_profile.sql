SELECT
    seq, payment_id,
    regexp_extract_all(reference, 'INV-\p{Nd}{8}')[1] AS dashed_id,
    regexp_extract_all(reference, '(?:^|[^\pL\pN_])(\p{Nd}{8})(?:[^\pL\pN_]|$)', 1)[1]
        AS bare_number,
    quoted_po AS po_number,
    invoice_word,
    regexp_extract_all(reference, '(?i)(?:^|[^\pL\pN_])(INV\p{Nd}{8})(?:[^\pL\pN_]|$)', 1)[1]
        AS compact_id
FROM distinct_payments LEFT JOIN identifiers_in_text ON text = reference
