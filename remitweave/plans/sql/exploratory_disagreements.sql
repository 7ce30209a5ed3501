WITH
production AS (
    SELECT
        invoice_id, list_sort(list(DISTINCT status)) AS statuses,
        list_distinct(list(payment_id)) AS ids
    FROM decided_cases GROUP BY invoice_id
),
exploratory AS (
    SELECT
        invoice_id, list_sort(list(DISTINCT status)) AS statuses,
        list_distinct(list(payment_id)) AS ids
    FROM reconcile_exploratory GROUP BY invoice_id
)
SELECT
    invoice_id, p.statuses AS production_statuses, e.statuses AS exploratory_statuses,
    len(p.ids) - len(list_intersect(p.ids, e.ids)) AS only_production,
    len(e.ids) - len(list_intersect(p.ids, e.ids)) AS only_exploratory
FROM production p JOIN exploratory e USING (invoice_id)
WHERE p.statuses <> e.statuses OR only_production > 0 OR only_exploratory > 0
