SELECT
    seq,
    CASE
        WHEN quoted_invoice_id IS NOT NULL THEN 'invoice'
        WHEN quoted_po IS NOT NULL THEN 'po'
        ELSE 'loose'
    END AS scope,
    coalesce(quoted_invoice_id, quoted_po) AS target
FROM notes LEFT JOIN identifiers_in_text USING (text)
