SELECT
    invoice_id, payment_id, case_key,
    if(reply IS NULL, 'requested', 'stored') AS origin,
    coalesce(reply, 'LLM says: ' || status) AS ai_explanation
FROM decided_cases LEFT JOIN last_replies USING (case_key)
