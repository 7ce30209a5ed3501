WITH latest AS (SELECT scope, target, max(seq) AS seq FROM note_scopes GROUP BY ALL)
SELECT
    i.invoice_id,
    CASE
        WHEN own.seq IS NOT NULL THEN 'invoice'
        WHEN po.seq IS NOT NULL THEN 'po'
        WHEN v.note_seq IS NOT NULL THEN 'vendor'
        ELSE 'none'
    END AS attached_by,
    n.seq AS note_seq, n.text AS note_text, n.source AS note_source
FROM accepted_invoices i
LEFT JOIN latest own ON own.scope = 'invoice' AND own.target = i.invoice_id
LEFT JOIN latest po ON po.scope = 'po' AND po.target = i.po_number
LEFT JOIN vendor_policy_notes v ON v.vendor = i.vendor
LEFT JOIN notes n ON n.seq = coalesce(own.seq, po.seq, v.note_seq)
