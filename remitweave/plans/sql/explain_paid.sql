SELECT invoice_id, payment_id, status, explanation
FROM explained_cases
WHERE status IN ('Matched', 'Partial Match')
