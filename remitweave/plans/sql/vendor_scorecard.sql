SELECT
    vendor,
    count(*) FILTER (is_first) AS invoice_count,
    count(*) FILTER (is_first AND status = 'Matched') AS matched_count,
    count(*) FILTER (is_first AND status = 'Partial Match') AS partial_count,
    count(*) FILTER (is_first AND status = 'Needs Review') AS review_count,
    count(*) FILTER (is_first AND status = 'Suspicious') AS suspicious_count,
    count(*) FILTER (is_first AND status = 'Unmatched') AS unpaid_count,
    count(payment_id) AS payment_count,
    count(*) FILTER (is_late) AS late_payment_count,
    matched_count / invoice_count AS auto_match_rate
FROM (
    SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY payment_seq) = 1 AS is_first
    FROM decided_cases
    WHERE invoice_id IS NOT NULL
)
GROUP BY vendor
