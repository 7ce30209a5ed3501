-- The three signals and the confidence of each compared pair.
SELECT
    payment_id, invoice_id, invoice_seq,
    similarity AS name_signal,
    same_currency::DOUBLE AS currency_signal,
    if(paid + owed IS NULL, NULL, least(paid, owed) / nullif(greatest(paid, owed), 0))
        AS amount_signal,
    printf(
        '%.2f',
        (coalesce(name_signal, 0) + currency_signal + coalesce(amount_signal, 0))
        / list_count([name_signal, currency_signal, amount_signal])
    )::DOUBLE AS confidence
FROM compared_pairs LEFT JOIN gestalt_ratios USING (vendor, payer_name)
