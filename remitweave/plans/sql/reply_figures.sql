-- Every figure in a reply, and in what the rewriter was told about that case.
SELECT invoice_id, payment_id, origin,
       regexp_replace(replace(written, ',', ''), '\.0+$|(\.[0-9]*[1-9])0+$', '\1') AS figure
FROM (
    SELECT invoice_id, payment_id, origin,
           unnest(regexp_extract_all(
               -- Marks the commas before exactly three digits, since there is no lookahead here.
               regexp_replace(
                   replace(replace(text, '~', ' '), ',', ',,') || ' ',
                   ',([0-9]{3}[^0-9])', '~\1', 'g'
               ).replace(',~', '~'),
               '[0-9]+(~[0-9]{3})*(\.[0-9]+)?'
           )).replace('~', ',') AS written
    FROM rewrite_requests JOIN last_replies USING (case_key),
         LATERAL (
             VALUES ('reply', reply), ('rules', rule_reason), ('key', case_key), ('note', note_text)
         ) AS texts(origin, text)
)
