SELECT name AS vendor, token, n.seq AS note_seq, n.text AS note_text, n.source AS note_source
FROM name_tokens
LEFT JOIN (SELECT *, lower(text) AS lowered FROM scoped_notes WHERE scope = 'loose') n
    ON contains(lowered, token)
WHERE name IN (SELECT vendor FROM invoices)
QUALIFY row_number() OVER (PARTITION BY name ORDER BY n.seq) = 1
