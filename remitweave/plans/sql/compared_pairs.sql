-- Every payment and invoice that some job scores against each other.
SELECT
    payment_id, invoice_id, i.seq AS invoice_seq, vendor, payer_name,
    coalesce(p.currency = i.currency, false) AS same_currency,
    p.amount::VARCHAR::DOUBLE AS paid, i.amount::VARCHAR::DOUBLE AS owed
FROM (
    SELECT payment_id, invoice_id FROM payment_links
    UNION SELECT payment_id, invoice_id FROM labelled_pairs
    UNION SELECT payment_id, invoice_id FROM orphan_candidates
)
JOIN accepted_payments p USING (payment_id)
JOIN accepted_invoices i USING (invoice_id)
