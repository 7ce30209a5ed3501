-- The last valid reply per key.
SELECT case_key, max(seq) AS reply_seq, arg_max(explanation, seq) AS reply
FROM rewrite_replies
WHERE explanation IS NOT NULL
GROUP BY case_key
