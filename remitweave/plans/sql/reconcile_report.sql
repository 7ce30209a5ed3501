SELECT
    invoice_id,
    if(invoice_id IS NULL, payment_id, NULL) AS orphan_payment_id,
    coalesce(list(payment_id ORDER BY payment_seq) FILTER (payment_id IS NOT NULL), [])
        AS matched_payment_ids,
    first(status ORDER BY payment_seq) AS status,
    printf(
        '%.2f', list_reduce(list(confidence ORDER BY payment_seq), lambda x, y: x + y) / count(*)
    )::DOUBLE AS confidence,
    first(remaining_balance ORDER BY payment_seq) AS remaining_balance,
    first(suggested_action ORDER BY payment_seq) AS suggested_action,
    first(explanation ORDER BY payment_seq) AS explanation
FROM explained_cases
GROUP BY 1, 2
