SELECT
    p.payment_id, payment_date, payer_name, currency, amount, reference,
    if(coalesce(quoted_invoice_id, quoted_po) IS NULL, 'no_identifier', 'unknown_identifier')
        AS reason
FROM accepted_payments p
JOIN payment_reference_ids q ON q.seq = p.seq
JOIN payment_links l ON l.payment_seq = p.seq
WHERE l.invoice_id IS NULL
