SELECT
    p.currency,
    CASE
        WHEN d.seq IS NULL THEN 'repeat'
        WHEN l.payment_seq IS NULL THEN 'rejected'
        WHEN l.invoice_id IS NOT NULL THEN 'linked'
        ELSE 'orphan'
    END AS disposition,
    count(*) AS row_count,
    count(*) - count(p.amount) AS null_amounts,
    coalesce(sum(p.amount), 0) AS total_amount
FROM payments p
LEFT JOIN distinct_payments d ON d.seq = p.seq
LEFT JOIN payment_links l ON l.payment_seq = p.seq
GROUP BY ALL
