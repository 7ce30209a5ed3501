-- Decided cases with their confidence and explanation.
WITH worded AS (
    SELECT
        c.*, name_signal, coalesce(confidence, 0.2) AS confidence,
        coalesce(regexp_replace(payment_amount::VARCHAR, '0$', ''), 'nan') AS p,
        coalesce(regexp_replace(invoice_amount::VARCHAR, '0$', ''), 'nan') AS i,
        coalesce(payment_currency, 'nan') AS pc,
        coalesce(invoice_currency, 'nan') AS ic,
        ' Note: ''' || note_text || '''.' AS cited
    FROM decided_cases c LEFT JOIN pair_signals USING (invoice_id, payment_id)
)
SELECT *, CASE
    WHEN status = 'Unmatched' AND payer_name IS NULL
        THEN 'No payment could be matched to this invoice.'
    WHEN status = 'Unmatched' THEN format(
        'Payment {} from ''{}'' ({} {}) has no matching invoice (ref: ''{}'').',
        payment_id, payer_name, p, pc, reference
    )
    WHEN status = 'Partial Match' THEN concat(
        format('Partial payment: {} of {} {}', p, i, pc),
        '; outstanding balance ' || amount_gap,
        coalesce(cited, '.')
    )
    WHEN status = 'Matched' THEN 'Matched: ' || concat_ws(
        '; ',
        if(
            amount_gap <> 0,
            amount_gap || ' difference explained by a discount/adjustment',
            format('amount {} {} matches', p, pc)
        ),
        CASE WHEN name_signal < 1
            THEN printf('payer ~%.0f%% similar to vendor (likely typo)', name_signal * 100)
        END,
        'note: ''' || note_text || ''''
    ) || '.'
    WHEN status = 'Suspicious'
        THEN concat('Possible duplicate payment; do not close until verified.', cited)
    WHEN regexp_matches(
        note_text, '(?i)verify|manually review|review before|(^|[^\pL\pN_])EUR([^\pL\pN_]|$)'
    ) THEN format(
        'Flagged for review by the note policy: ''{}''{}.',
        note_text, if(same_currency, '', format(' — paid in {} vs {} invoiced', pc, ic))
    )
    WHEN is_late THEN concat('Payment is past the invoice due date; review.', cited)
    WHEN invoice_amount IS NOT NULL AND NOT same_currency
        THEN concat(format('Currency {} does not match invoiced {}.', pc, ic), cited)
    WHEN payer_name = 'Unknown Vendor'
        THEN 'Unknown payer (''Unknown Vendor''); origin cannot be confirmed.'
    WHEN amount_gap < 0
        THEN concat(format('Overpayment: {} {} against {} invoiced.', p, pc, i), cited)
    ELSE concat('Ambiguous signal; needs human review.', cited)
END AS explanation
FROM worded
