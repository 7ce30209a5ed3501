SELECT
    invoice_id, payment_id, reply_seq,
    coalesce(invented, []) AS invented_figures, coalesce(dropped, []) AS dropped_figures,
    CASE
        WHEN regexp_full_match(reply, '[\pZ\x09-\x0D\x{85}]*') THEN 'blank'
        WHEN len(invented_figures) > 0 THEN 'invented'
        ELSE 'passed'
    END AS verdict,
    CASE WHEN verdict = 'passed' THEN reply ELSE rule_reason END AS checked_explanation
FROM rewrite_requests JOIN last_replies USING (case_key)
LEFT JOIN (
    SELECT ids,
           list(figure ORDER BY figure) FILTER (origins = ['reply']) AS invented,
           list(figure ORDER BY figure) FILTER ('rules' IN origins AND 'reply' NOT IN origins)
               AS dropped
    FROM (
        SELECT [invoice_id, payment_id] AS ids, figure, list(DISTINCT origin) AS origins
        FROM reply_figures GROUP BY ALL
    )
    GROUP BY ids
) ON ids IS NOT DISTINCT FROM [invoice_id, payment_id]
