SELECT
    vendor, len(delays) AS payment_count,
    delays[(payment_count * 50 + 99) // 100] AS p50_days,
    delays[(payment_count * 90 + 99) // 100] AS p90_days,
    delays[(payment_count * 99 + 99) // 100] AS p99_days
FROM (
    SELECT vendor, list_sort(list((payment_date::DATE - due_date::DATE)::INT)) AS delays
    FROM case_figures
    WHERE payment_date IS NOT NULL AND due_date IS NOT NULL
    GROUP BY vendor
)
