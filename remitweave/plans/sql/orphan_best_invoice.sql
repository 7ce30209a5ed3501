SELECT payment_id, invoice_id, (name_signal + amount_signal) / 2 AS score
FROM orphan_payments
LEFT JOIN orphan_candidates USING (payment_id)
LEFT JOIN pair_signals USING (payment_id, invoice_id)
QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY score DESC, invoice_seq) = 1
