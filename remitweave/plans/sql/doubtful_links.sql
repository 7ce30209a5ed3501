SELECT
    l.payment_id, l.invoice_id, link_method,
    link_method = 'id' AND o.po_number IS NOT NULL AND i.po_number IS DISTINCT FROM o.po_number
        AS po_conflict,
    link_method = 'po' AND o.invoice_count > 1 AS shared_po,
    coalesce(name_signal < 0.5, false) AS stranger_payer
FROM payment_links l
JOIN pair_signals s USING (payment_id, invoice_id)
JOIN accepted_invoices i USING (invoice_id)
JOIN payment_reference_ids q ON q.seq = l.payment_seq
LEFT JOIN po_owners o ON o.po_number = q.quoted_po
WHERE po_conflict OR shared_po OR stranger_payer
