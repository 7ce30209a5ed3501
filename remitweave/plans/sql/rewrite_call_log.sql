WITH placed AS (
    SELECT c.case_key, c.status, c.note_text,
        row_number() OVER (ORDER BY p.seq NULLS LAST, c.invoice_id) AS place
    FROM explained_cases c LEFT JOIN accepted_payments p USING (payment_id)
),
sent AS (
    SELECT *, (place - 1) // 50 + 1 AS call_no,
        coalesce(sum(length(note_text)) OVER (PARTITION BY (place - 1) // 50), 0) > 2000 AS failed
    FROM placed
)
SELECT
    call_no,
    count(*) AS request_count,
    CASE WHEN failed THEN 'failed' ELSE 'answered' END AS outcome,
    CASE WHEN failed THEN 'request too long' END AS error,
    count(*) FILTER (NOT failed AND status != 'Unmatched') AS reworded_count,
    coalesce(list(case_key ORDER BY place) FILTER (failed OR status = 'Unmatched'), []) AS kept_keys
FROM sent
GROUP BY call_no, failed
