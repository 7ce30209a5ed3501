SELECT
    invoice_id, payment_id, case_key, status, suggested_action, reply_seq,
    coalesce(reply, explanation) AS ai_explanation
FROM explained_cases LEFT JOIN last_replies USING (case_key)
