WITH fitting AS (
    SELECT n.seq FROM note_scopes n JOIN accepted_invoices ON target = invoice_id
    WHERE scope = 'invoice'
    UNION
    SELECT n.seq FROM note_scopes n JOIN accepted_invoices ON target = po_number
    WHERE scope = 'po'
    UNION
    SELECT seq FROM scoped_notes JOIN name_tokens ON contains(lower(text), token)
    WHERE scope = 'loose' AND name IN (SELECT vendor FROM accepted_invoices)
)
SELECT *, if(seq IN (SELECT seq FROM fitting), 'outranked', 'no_target') AS reason
FROM note_scopes ANTI JOIN invoice_notes ON note_seq = seq
