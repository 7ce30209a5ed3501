-- Cases with their note, verdict, status, balance and action.
SELECT
    f.*, note_text, note_source, data_status,
    concat(reference, note_text) AS evidence_text,
    CASE
        WHEN regexp_matches(evidence_text, '(?i)twice|duplicate|same payment|accidentally')
            THEN 'Suspicious'
        WHEN regexp_matches(
            evidence_text, '(?i)verify|manually review|(^|[^\pL\pN_])EUR([^\pL\pN_]|$)|mismatch'
        ) THEN 'Needs Review'
        WHEN regexp_matches(evidence_text, '(?i)partial|remaining balance|installment')
            THEN 'Partial Match'
        WHEN regexp_matches(evidence_text, '(?i)confirmed|discount|payment applied|invoice.*paid')
            THEN 'Matched'
        ELSE 'Unmatched'
    END AS verdict,
    if(is_linked, if(verdict = 'Unmatched', data_status, verdict), 'Unmatched') AS status,
    if(status = 'Matched', 0, f.amount_gap) AS remaining_balance,
    CASE status
        WHEN 'Matched' THEN 'Auto-match'
        WHEN 'Partial Match' THEN 'Keep invoice open'
        WHEN 'Unmatched' THEN 'Investigate unmatched payment'
        ELSE 'Manual review required'
    END AS suggested_action,
    coalesce(f.payment_id, f.invoice_id) AS case_key
FROM case_figures f
LEFT JOIN invoice_notes n ON n.invoice_id = f.invoice_id
LEFT JOIN case_checks c ON c.payment_id = f.payment_id
