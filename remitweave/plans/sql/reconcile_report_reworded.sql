SELECT r.* REPLACE (coalesce(reply, explanation) AS explanation), reply IS NOT NULL AS reworded
FROM reconcile_report r
LEFT JOIN last_replies ON case_key = coalesce(matched_payment_ids[1], invoice_id)
