SELECT
    seq, payment_id,
    invoice_word IS NOT NULL AS has_invoice_word,
    isolated_digits IS NOT NULL AS has_isolated_digits,
    if(has_invoice_word AND has_isolated_digits, 'INV-' || isolated_digits, suffixed_id)
        AS loose_invoice_id,
    quoted_po
FROM payments LEFT JOIN identifiers_in_text ON text = reference
