{{cohort}}, {{eligibility}},
ids AS (SELECT DISTINCT student_id FROM detail),
known AS (
    SELECT student_id, student_id AS matched_id FROM ids
    UNION
    SELECT i.student_id, rtrim(p.id)
    FROM ids i JOIN (SELECT rtrim(student_id) AS student_id, unnest(prev_ids[1:4]) AS id FROM students) p USING (student_id)
    WHERE trim(p.id) <> ''
),
best AS (
    SELECT k.student_id, k.matched_id, s.term, s.code,
           row_number() OVER (PARTITION BY k.student_id ORDER BY s.term DESC, k.matched_id = k.student_id DESC,
                              s.code DESC NULLS LAST, k.matched_id) AS rn
    FROM known k JOIN submitted s ON s.student_id = k.matched_id
)
SELECT i.student_id,
       CASE WHEN b.matched_id IS NULL THEN (SELECT min(code) FROM build u WHERE u.student_id = i.student_id)
            WHEN b.code = '' THEN 'Pre-SB1720' ELSE b.code END AS dev_ed_code,
       b.term, b.matched_id
FROM ids i LEFT JOIN best b ON b.student_id = i.student_id AND b.rn = 1
