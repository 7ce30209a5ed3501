SELECT * FROM distinct_payments
WHERE payment_id IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY payment_id) = 1
