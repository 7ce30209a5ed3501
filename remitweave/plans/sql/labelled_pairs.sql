-- The deciding label of each judged pair of an accepted payment and invoice.
SELECT payment_id, invoice_id, max(label_id) AS label_id, arg_max(is_match, label_id) AS is_match
FROM match_labels
SEMI JOIN accepted_payments USING (payment_id)
SEMI JOIN accepted_invoices USING (invoice_id)
WHERE is_match IN (0, 1)
GROUP BY ALL
