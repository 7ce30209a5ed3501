SELECT *, row_number() OVER (
    PARTITION BY currency
    ORDER BY exposure DESC NULLS LAST, payment_id NULLS LAST, invoice_id NULLS LAST
) AS queue_position
FROM (
    SELECT
        invoice_id, payment_id, status, suggested_action,
        if(payment_id IS NULL, invoice_currency, payment_currency) AS currency,
        abs(if(payment_id IS NULL, invoice_amount, payment_amount)) AS exposure
    FROM decided_cases ANTI JOIN review_audit_trail USING (case_key)
    WHERE status IN ('Needs Review', 'Suspicious', 'Unmatched')
)
