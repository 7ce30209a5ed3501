WITH naming AS (SELECT * FROM notes JOIN identifiers_in_text USING (text))
SELECT
    i.invoice_id, a.seq AS id_note_seq, b.seq AS po_note_seq,
    coalesce(a.text, b.text) AS note_text, coalesce(a.source, b.source) AS note_source
FROM accepted_invoices i
LEFT JOIN naming a ON a.suffixed_id = i.invoice_id
LEFT JOIN naming b ON b.quoted_po = i.po_number
