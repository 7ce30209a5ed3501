SELECT
    invoice_id, payment_id, status, suggested_action, explanation,
    coalesce(
        'LLM says: ' || max(nullif(status, 'Unmatched')) OVER (PARTITION BY case_key), explanation
    ) AS ai_explanation
FROM explained_cases
