SELECT
    *,
    row_number() OVER history AS step_no,
    lag(decision, 1, 'open') OVER history AS previous_decision
FROM (
    SELECT DISTINCT event_id, case_key, event_time, reviewer, lower(trim(decision, ' ')) AS decision
    FROM review_events
)
WHERE decision IN ('approve', 'reject', 'resolved')
    AND case_key IS NOT NULL AND event_time IS NOT NULL
WINDOW history AS (PARTITION BY case_key ORDER BY event_time, event_id)
