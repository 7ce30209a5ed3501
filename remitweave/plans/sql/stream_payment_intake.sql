SELECT *, CASE
    WHEN payment_id IS NULL THEN 'missing_id'
    WHEN count(*) OVER (PARTITION BY payment_id) > 1 THEN 'conflicting_id'
    ELSE 'accepted'
END AS intake_state
FROM distinct_payments
