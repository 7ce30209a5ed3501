WITH quoting AS (
    SELECT p.*, loose_invoice_id, quoted_po
    FROM accepted_payments p JOIN loose_reference_ids USING (seq)
)
SELECT
    i.invoice_id, a.payment_id AS id_payment_id, b.payment_id AS po_payment_id,
    coalesce(a.payment_id, b.payment_id) AS payment_id,
    coalesce(a.payment_date, b.payment_date) AS payment_date,
    coalesce(a.payer_name, b.payer_name) AS payer_name,
    coalesce(a.reference, b.reference) AS reference,
    coalesce(a.currency, b.currency) AS payment_currency,
    coalesce(a.amount, b.amount) AS payment_amount,
    coalesce(coalesce(a.payment_date, b.payment_date) > i.due_date, false) AS is_late
FROM accepted_invoices i
LEFT JOIN quoting a ON a.loose_invoice_id = i.invoice_id
LEFT JOIN quoting b ON b.quoted_po = i.po_number
