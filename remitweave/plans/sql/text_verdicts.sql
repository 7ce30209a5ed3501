SELECT invoice_id, payment_id, evidence_text, verdict FROM decided_cases
