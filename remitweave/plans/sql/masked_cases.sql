SELECT
    invoice_id,
    first(status ORDER BY payment_seq) AS reported_status,
    count(*) AS payment_count,
    count(*) FILTER (status = 'Needs Review') AS review_count,
    count(*) FILTER (status = 'Suspicious') AS suspicious_count,
    first(payment_id ORDER BY payment_seq) FILTER (status IN ('Needs Review', 'Suspicious'))
        AS first_flagged_payment_id
FROM decided_cases
WHERE is_linked
GROUP BY invoice_id
HAVING reported_status IN ('Matched', 'Partial Match') AND review_count + suspicious_count > 0
