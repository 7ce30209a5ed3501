SELECT DISTINCT
    invoice_id, currency, amount, a.payment_id AS payment_id_a, b.payment_id AS payment_id_b
FROM distinct_payment_links a JOIN distinct_payment_links b USING (invoice_id, currency, amount)
WHERE a.payment_id < b.payment_id
    AND b.payment_date
        BETWEEN a.payment_date - INTERVAL 168 HOUR AND a.payment_date + INTERVAL 168 HOUR
