SELECT
    table_name, column_name,
    CASE
        WHEN column_name = 'amount' THEN 'decimal(18,2)'
        WHEN column_name LIKE '%date' THEN 'timestamp_ntz'
        ELSE 'string'
    END AS data_type,
    row_count, non_null_count
FROM (
    SELECT 'invoices' AS table_name, count(*) AS row_count, count(COLUMNS(* EXCLUDE (seq, copies)))
    FROM distinct_invoices
    UNION ALL BY NAME
    SELECT 'payments' AS table_name, count(*) AS row_count, count(COLUMNS(* EXCLUDE (seq, copies)))
    FROM distinct_payments
    UNION ALL BY NAME
    SELECT 'notes' AS table_name, count(*) AS row_count, count(COLUMNS(* EXCLUDE (seq))) FROM notes
) UNPIVOT (non_null_count FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_count))))
