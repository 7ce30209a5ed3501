SELECT
    seq,
    CASE
        WHEN regexp_matches(text, '(?i)twice|duplicate|same payment|accidentally') THEN 'Suspicious'
        WHEN regexp_matches(
            text, '(?i)verify|manually review|(^|[^\pL\pN_])EUR([^\pL\pN_]|$)|mismatch'
        ) THEN 'Needs Review'
        WHEN regexp_matches(text, '(?i)partial|remaining balance|installment') THEN 'Partial Match'
        WHEN regexp_matches(text, '(?i)confirmed|discount|payment applied|invoice.*paid')
            THEN 'Matched'
        ELSE 'Unmatched'
    END AS production_verdict,
    coalesce(verdict, 'Unmatched') AS exploratory_verdict
FROM notes LEFT JOIN exploratory_verdicts USING (text)
