-- Each invoice's candidate payments times its candidate notes.
WITH policies AS (
    SELECT name AS vendor, min(seq) AS seq
    FROM notes
    JOIN identifiers_in_text USING (text)
    JOIN name_tokens ON contains(lower(text), token)
    WHERE suffixed_id IS NULL AND quoted_po IS NULL
    GROUP BY name
)
SELECT
    p.*, i.currency AS invoice_currency, i.amount AS invoice_amount,
    coalesce(c.note_text, n.text) AS note_text,
    if(c.note_text IS NULL, n.source, c.note_source) AS note_source
FROM payment_candidates p
JOIN note_candidates c USING (invoice_id)
JOIN accepted_invoices i USING (invoice_id)
LEFT JOIN policies USING (vendor)
LEFT JOIN notes n ON n.seq = policies.seq
