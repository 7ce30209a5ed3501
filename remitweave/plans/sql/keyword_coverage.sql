WITH keywords AS (
    SELECT rule_status, unnest(string_split(pattern, '|')) AS keyword
    FROM (VALUES
        ('Suspicious', 'twice|duplicate|same payment|accidentally'),
        ('Needs Review', 'verify|manually review|\bEUR\b|mismatch'),
        ('Partial Match', 'partial|remaining balance|installment'),
        ('Matched', 'confirmed|discount|payment applied|invoice.*paid')
    ) rules (rule_status, pattern)
),
hits AS (
    SELECT
        keyword, verdict = rule_status AS wins,
        count(*) OVER (PARTITION BY payment_id, rule_status) = 1 AS alone
    FROM decided_cases
    JOIN keywords
        ON regexp_matches(evidence_text, '(?i)' || replace(keyword, '\b', '(^|[^\pL\pN_]|$)'))
    WHERE is_linked
)
SELECT
    keyword, rule_status, count(wins) AS hit_cases,
    count(*) FILTER (wins) AS winning_cases, count(*) FILTER (wins AND alone) AS sole_cases
FROM keywords LEFT JOIN hits USING (keyword)
GROUP BY ALL
