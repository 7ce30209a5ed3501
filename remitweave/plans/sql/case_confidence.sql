SELECT
    invoice_id, payment_id, name_signal, currency_signal, amount_signal,
    coalesce(confidence, 0.2) AS confidence
FROM case_figures LEFT JOIN pair_signals USING (invoice_id, payment_id)
