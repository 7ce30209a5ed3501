SELECT
    page_no, min(seq) AS first_seq, count(*) AS note_count,
    string_agg(coalesce(text, ''), ' ' ORDER BY seq) AS corpus
FROM (SELECT *, (row_number() OVER (ORDER BY seq) + 999) // 1000 AS page_no FROM notes)
GROUP BY page_no
