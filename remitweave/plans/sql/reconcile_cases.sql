SELECT
    invoice_id, vendor, po_number, due_date, invoice_currency, invoice_amount,
    payment_id, payment_date, payer_name, reference, payment_currency, payment_amount,
    note_text, note_source, evidence_text, is_late,
    status, remaining_balance, confidence, explanation
FROM explained_cases
