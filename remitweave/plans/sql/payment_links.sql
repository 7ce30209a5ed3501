SELECT
    p.payment_id,
    p.seq AS payment_seq,
    coalesce(i.invoice_id, o.invoice_id) AS invoice_id,
    CASE WHEN i.seq IS NOT NULL THEN 'id' WHEN o.invoice_id IS NOT NULL THEN 'po' ELSE 'none' END
        AS link_method
FROM accepted_payments p
JOIN payment_reference_ids q ON q.seq = p.seq
LEFT JOIN accepted_invoices i ON i.invoice_id = q.quoted_invoice_id
LEFT JOIN po_owners o ON o.po_number = q.quoted_po
