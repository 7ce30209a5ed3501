SELECT
    payment_id, invoice_id, status, data_status, amount_gap,
    if(status = 'Matched' AND amount_gap > 0, amount_gap, 0) AS written_off
FROM decided_cases
WHERE status <> data_status
