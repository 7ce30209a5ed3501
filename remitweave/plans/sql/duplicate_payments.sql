SELECT
    invoice_id, payment_currency AS currency, payment_amount AS amount,
    count(*) AS payment_count,
    list(payment_id ORDER BY payment_seq) AS payment_ids,
    sum(payment_amount) - payment_amount AS repeated_amount,
    coalesce(bool_and(same_currency) AND sum(payment_amount) > min(invoice_amount), false)
        AS exceeds_invoice
FROM case_figures
WHERE is_linked AND payment_currency IS NOT NULL AND payment_amount IS NOT NULL
GROUP BY invoice_id, payment_currency, payment_amount
HAVING count(*) > 1
