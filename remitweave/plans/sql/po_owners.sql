SELECT po_number, arg_max(invoice_id, seq) AS invoice_id, count(*) AS invoice_count
FROM accepted_invoices
WHERE po_number IS NOT NULL
GROUP BY po_number
