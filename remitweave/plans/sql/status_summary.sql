SELECT
    date_trunc('month', if(payment_id IS NULL, due_date, payment_date))::DATE AS month_start,
    if(payment_id IS NULL, invoice_currency, payment_currency) AS currency,
    status,
    count(*) AS case_count,
    count(DISTINCT invoice_id) AS invoice_count,
    count(*) FILTER (is_late) AS late_count,
    coalesce(sum(payment_amount), 0) AS paid_amount,
    coalesce(sum(invoice_amount) FILTER (payment_id IS NULL), 0) AS unpaid_amount
FROM decided_cases
GROUP BY ALL
