SELECT invoice_id, payment_id, explanation FROM explained_cases WHERE status = 'Unmatched'
