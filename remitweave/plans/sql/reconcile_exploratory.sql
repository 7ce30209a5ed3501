SELECT
    invoice_id, payment_id, invoice_amount, payment_amount, note_text, note_source,
    CASE
        WHEN verdict IS NOT NULL THEN verdict
        WHEN is_late OR coalesce(invoice_currency <> payment_currency, true) THEN 'Needs Review'
        WHEN payer_name = 'Unknown Vendor' THEN 'Needs Review'
        WHEN payment_amount < invoice_amount THEN 'Partial Match'
        WHEN payment_amount = invoice_amount THEN 'Matched'
        ELSE 'Needs Review'
    END AS status,
    (invoice_amount::DECIMAL(19, 2) - payment_amount)::DECIMAL(19, 2) AS remaining_balance
FROM exploratory_combinations JOIN exploratory_verdicts ON text = concat(reference, note_text)
UNION ALL BY NAME
SELECT payment_id, amount AS payment_amount, 'Unmatched' AS status
FROM accepted_payments ANTI JOIN payment_candidates USING (payment_id)
