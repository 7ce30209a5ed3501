SELECT
    payment_date::DATE AS payment_day, currency,
    count(invoice_id) AS linked_count,
    count(*) - count(invoice_id) AS orphan_count,
    coalesce(sum(amount) FILTER (invoice_id IS NOT NULL), 0) AS linked_amount,
    coalesce(sum(amount) FILTER (invoice_id IS NULL), 0) AS orphan_amount
FROM distinct_payment_links
GROUP BY ALL
