SELECT * FROM distinct_invoices
WHERE invoice_id IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY invoice_id) = 1
