-- The result when no model is configured.
SELECT invoice_id, payment_id, status, suggested_action, explanation, explanation AS ai_explanation,
       false AS reworded
FROM explained_cases
