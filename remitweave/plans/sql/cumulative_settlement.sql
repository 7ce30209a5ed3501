SELECT
    *,
    CASE sign(open_balance)
        WHEN 1 THEN 'open' WHEN 0 THEN 'settled' WHEN -1 THEN 'overpaid' ELSE 'unknown'
    END AS settlement
FROM (
    SELECT
        payment_id, invoice_id,
        row_number() OVER so_far AS payment_no,
        same_currency AND payment_amount IS NOT NULL AS counted,
        sum(if(counted, payment_amount, 0)) OVER so_far AS paid_so_far,
        invoice_amount - paid_so_far AS open_balance
    FROM case_figures
    WHERE is_linked
    WINDOW so_far AS (PARTITION BY invoice_id ORDER BY payment_seq)
)
