SELECT seq, payment_id, quoted_invoice_id, quoted_po
FROM payments LEFT JOIN identifiers_in_text ON text = reference
