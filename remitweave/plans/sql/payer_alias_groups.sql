WITH RECURSIVE
ends AS (
    SELECT unnest([vendor, payer_name]) AS a, unnest([payer_name, vendor]) AS b, similarity
    FROM name_similarity
),
reach AS (
    SELECT a AS name, a AS reached FROM ends
    UNION
    SELECT name, b FROM reach JOIN ends ON a = reached AND similarity > 0.8
)
SELECT name, min(reached) AS group_name, count(*) AS group_size FROM reach GROUP BY name
