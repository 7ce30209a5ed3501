WITH RECURSIVE
ties AS (
    SELECT DISTINCT x.invoice_id AS a, y.invoice_id AS b
    FROM remittance_mentions x JOIN remittance_mentions y USING (payment_id)
    WHERE x.is_known AND y.is_known
),
reach AS (
    SELECT invoice_id AS origin, invoice_id FROM accepted_invoices
    UNION
    SELECT origin, b FROM reach JOIN ties ON a = invoice_id AND b > origin
),
members AS (SELECT invoice_id, min(origin) AS cluster_id FROM reach GROUP BY invoice_id)
SELECT * FROM members JOIN (
    SELECT
        cluster_id,
        count(DISTINCT invoice_id) AS invoice_count,
        count(DISTINCT payment_id) AS payment_count
    FROM members LEFT JOIN remittance_mentions USING (invoice_id)
    GROUP BY cluster_id
) USING (cluster_id)
