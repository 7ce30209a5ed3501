-- Takes the longest common block, then the same again left and right of it. In a payer name of
-- 200 characters or more, frequent characters are masked for the search and only extend a block.
WITH RECURSIVE
names AS (
    SELECT DISTINCT vendor, payer_name, lower(vendor) AS a, lower(payer_name) AS b
    FROM compared_pairs
    WHERE vendor IS NOT NULL AND payer_name IS NOT NULL
),
parts AS (
    SELECT vendor, payer_name, 0::BIGINT AS matched, a, b, coalesce(array_to_string([
        if(len(b) >= 200 AND len(b) - len(replace(b, c, '')) > len(b) // 100 + 1, chr(1), c)
        FOR c IN regexp_extract_all(b, '(?s).')
    ], ''), '') AS masked
    FROM names
    WHERE a <> b
    UNION ALL
    SELECT
        vendor, payer_name, unnest([back + size + forth, 0]),
        unnest([left(a, i - back - 1), substr(a, i + size + forth)]),
        unnest([left(b, j - back - 1), substr(b, j + size + forth)]),
        unnest([left(masked, j - back - 1), substr(masked, j + size + forth)])
    FROM (
        SELECT
            *,
            len([k FOR k IN range(1, least(i, j)) IF substr(a, i - k, k) = substr(b, j - k, k)])
                AS back,
            len([
                k FOR k IN range(1, least(length(a) - i, length(b) - j) - size + 2)
                IF substr(a, i + size, k) = substr(b, j + size, k)
            ]) AS forth
        FROM (
            SELECT
                *, list_max(sizes) AS size, list_position(sizes, size) AS i,
                strpos(masked, substr(a, i, size)) AS j
            FROM (
                SELECT *, [
                    len([n FOR n IN range(1, len(a) - s + 2) IF contains(masked, substr(a, s, n))])
                    FOR s IN range(1, length(a) + 1)
                ] AS sizes
                FROM parts
                WHERE a <> '' AND b <> ''
            )
        )
    )
    WHERE back + size + forth > 0
)
SELECT
    vendor, payer_name,
    if(n.a = n.b, 1, 2 * sum(matched)::DOUBLE / (length(n.a) + length(n.b))) AS similarity
FROM names n LEFT JOIN parts USING (vendor, payer_name)
GROUP BY vendor, payer_name, n.a, n.b
