SELECT regexp_replace(reference, '[0-9]+', '#', 'g') AS shape, count(*) AS estimated_rows
FROM payments JOIN identifiers_in_text ON text = reference
WHERE quoted_invoice_id IS NULL AND quoted_po IS NULL
GROUP BY shape
QUALIFY count(*) * 100 >= sum(count(*)) OVER ()
