-- What the wider keywords make of each text that they are tried on.
SELECT text, CASE
    WHEN regexp_matches(text, '(?i)twice|duplicate|same payment|accidentally|doble|double')
        THEN 'Suspicious'
    WHEN regexp_matches(
        text, '(?i)verify|manually review|review before|EUR.*payment|any.*EUR|mismatch'
    ) THEN 'Needs Review'
    WHEN regexp_matches(text, '(?i)partial|remaining balance|balance will be paid|installment')
        THEN 'Partial Match'
    WHEN regexp_matches(text, '(?i)confirmed|applied.*discount|payment applied|invoice.*paid')
        THEN 'Matched'
END AS verdict
FROM (
    SELECT text FROM notes UNION SELECT concat(reference, note_text) FROM exploratory_combinations
)
