-- The invoice of every distinct payment row, whatever its id.
SELECT p.*, coalesce(i.invoice_id, o.invoice_id) AS invoice_id
FROM distinct_payments p
LEFT JOIN identifiers_in_text ON text = reference
LEFT JOIN accepted_invoices i ON i.invoice_id = quoted_invoice_id
LEFT JOIN po_owners o ON o.po_number = quoted_po
