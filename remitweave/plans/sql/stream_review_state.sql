SELECT
    case_key,
    last(decision ORDER BY step_no) AS current_state,
    last(reviewer ORDER BY step_no) AS reviewer,
    max(event_time) AS decided_at,
    min(event_time) AS first_decided_at,
    count(*) AS event_count
FROM review_audit_trail
GROUP BY case_key
