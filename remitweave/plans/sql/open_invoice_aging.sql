SELECT
    vendor, currency,
    CASE
        WHEN days IS NULL THEN 'no_due_date'
        WHEN days > 90 THEN 'over_90'
        WHEN days > 60 THEN '61_90'
        WHEN days > 30 THEN '31_60'
        WHEN days > 0 THEN '1_30'
        ELSE 'not_due'
    END AS bucket,
    count(*) AS invoice_count,
    sum(balance) AS open_amount
FROM (
    SELECT *, DATE '2025-06-30' - due_date::DATE AS days, amount - (
        SELECT coalesce(sum(payment_amount), 0)
        FROM case_figures f
        WHERE f.invoice_id = i.invoice_id AND same_currency
            AND payment_date::DATE <= DATE '2025-06-30'
    ) AS balance
    FROM accepted_invoices i
    WHERE invoice_date::DATE <= DATE '2025-06-30'
)
WHERE balance > 0
GROUP BY ALL
