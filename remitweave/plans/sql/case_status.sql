SELECT invoice_id, payment_id, is_late, status, remaining_balance, suggested_action
FROM decided_cases
