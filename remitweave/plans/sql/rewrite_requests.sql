SELECT
    invoice_id, payment_id, case_key, status AS flag, explanation AS rule_reason,
    coalesce(note_text, '') AS note_text
FROM explained_cases
