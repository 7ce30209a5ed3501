-- The lower-cased first word of every vendor and payer name.
SELECT name, lower(regexp_extract_all(name, '[^\t-\r\x1c-\x1f\x85\pZ]+')[1]) AS token
FROM (SELECT vendor AS name FROM invoices UNION SELECT payer_name FROM payments)
