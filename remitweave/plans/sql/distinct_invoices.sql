-- Invoice rows with repeats collapsed.
SELECT * EXCLUDE (seq), min(seq) AS seq, count(*) AS copies FROM invoices GROUP BY ALL
