SELECT *, if(record_id IS NULL, 'missing_id', 'conflicting_id') AS reason
FROM (
    SELECT 'invoices' AS table_name, seq, invoice_id AS record_id, copies
    FROM distinct_invoices ANTI JOIN accepted_invoices USING (seq)
    UNION ALL
    SELECT 'payments', seq, payment_id, copies
    FROM distinct_payments ANTI JOIN accepted_payments USING (seq)
)
