-- Each payment beside its invoice, and each unpaid invoice, before notes come in.
SELECT
    i.invoice_id, i.vendor, i.po_number, i.due_date,
    i.currency AS invoice_currency, i.amount AS invoice_amount,
    p.payment_id, p.seq AS payment_seq, p.payment_date, p.payer_name,
    coalesce(p.reference, '') AS reference,
    p.currency AS payment_currency, p.amount AS payment_amount,
    coalesce(p.payment_date > i.due_date, false) AS is_late,
    coalesce(p.currency = i.currency, false) AS same_currency,
    (i.amount::DECIMAL(19, 2) - p.amount)::DECIMAL(19, 2) AS amount_gap,
    i.invoice_id IS NOT NULL AND p.payment_id IS NOT NULL AS is_linked
FROM accepted_payments p
JOIN payment_links l ON l.payment_id = p.payment_id
FULL JOIN accepted_invoices i ON i.invoice_id = l.invoice_id
