SELECT
    row_number() OVER (ORDER BY r.invoice_id NULLS LAST, p.seq) AS report_position,
    r.* EXCLUDE (orphan_payment_id)
FROM reconcile_report r LEFT JOIN accepted_payments p ON p.payment_id = r.orphan_payment_id
