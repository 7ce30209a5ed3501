SELECT vendor, payer_name, count(*) AS payment_count, similarity
FROM case_figures JOIN gestalt_ratios USING (vendor, payer_name)
GROUP BY ALL
