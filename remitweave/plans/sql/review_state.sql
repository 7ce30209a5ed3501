SELECT
    invoice_id, payment_id, status, coalesce(current_state, 'open') AS current_state,
    reviewer, decided_at, coalesce(event_count, 0) AS event_count
FROM decided_cases LEFT JOIN stream_review_state USING (case_key)
