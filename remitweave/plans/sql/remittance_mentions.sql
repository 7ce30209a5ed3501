-- Each candidate is matched with the word characters around it, and counts if there are none.
WITH found AS (
    SELECT payment_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (
        SELECT payment_id, regexp_extract_all(
            reference, '(?i)[\pL\pN_]*(?:INV-?|invoice[\t-\r\x1c-\x1f\x85\pZ]+)\p{Nd}{8}[\pL\pN_]*'
        ) AS words
        FROM accepted_payments
    )
),
mentions AS (
    SELECT payment_id, 'INV-' || right(word, 8) AS invoice_id, min(place) AS place
    FROM found
    WHERE regexp_full_match(word, '(?i)(?:INV-?|invoice[\t-\r\x1c-\x1f\x85\pZ]+)\p{Nd}{8}')
    GROUP BY ALL
)
SELECT
    payment_id, m.invoice_id,
    row_number() OVER (PARTITION BY payment_id ORDER BY place)::INT AS mention_no,
    count(*) OVER (PARTITION BY payment_id)::INT AS mention_count,
    m.invoice_id IN (SELECT invoice_id FROM accepted_invoices) AS is_known,
    m.invoice_id IS NOT DISTINCT FROM l.invoice_id AS is_linked
FROM mentions m JOIN payment_links l USING (payment_id)
