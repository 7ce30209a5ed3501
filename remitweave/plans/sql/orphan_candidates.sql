-- Every unpaid invoice that could be suggested for an orphan payment.
SELECT p.payment_id, i.invoice_id
FROM orphan_payments p
JOIN name_tokens payer ON payer.name = p.payer_name
JOIN name_tokens vendor ON vendor.token = payer.token
JOIN unpaid_invoices i ON i.vendor = vendor.name AND i.currency = p.currency
WHERE p.amount > 0 AND i.amount > 0
    AND least(p.amount, i.amount)::DECIMAL(30, 2)
        >= greatest(p.amount, i.amount)::DECIMAL(30, 2) * 0.95
