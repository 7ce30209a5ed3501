SELECT
    *,
    match_count / pair_count AS match_rate,
    sum(match_count) OVER upwards / sum(pair_count) OVER upwards AS precision_from,
    sum(match_count) OVER upwards / nullif(sum(match_count) OVER (), 0) AS recall_from
FROM (
    SELECT
        least(greatest(round(confidence * 100), 0), 100)::INT AS band,
        count(*) AS pair_count, count(*) FILTER (is_match = 1) AS match_count
    FROM labelled_pairs JOIN pair_signals USING (payment_id, invoice_id)
    GROUP BY band
)
WINDOW upwards AS (ORDER BY band DESC)
