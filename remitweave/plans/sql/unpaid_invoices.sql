SELECT invoice_id, vendor, po_number, due_date, currency, amount
FROM accepted_invoices ANTI JOIN payment_links USING (invoice_id)
