SELECT
    invoice_id, payment_id, is_late,
    NOT same_currency AS currency_mismatch,
    coalesce(payer_name = 'Unknown Vendor', false) AS unknown_payer,
    CASE sign(amount_gap)
        WHEN 0 THEN 'exact' WHEN 1 THEN 'short' WHEN -1 THEN 'over' ELSE 'unknown'
    END AS amount_outcome,
    amount_gap,
    CASE
        WHEN is_late OR currency_mismatch OR unknown_payer THEN 'Needs Review'
        WHEN amount_outcome = 'short' THEN 'Partial Match'
        WHEN amount_outcome <> 'exact' THEN 'Needs Review'
        ELSE 'Matched'
    END AS data_status
FROM case_figures
WHERE is_linked
