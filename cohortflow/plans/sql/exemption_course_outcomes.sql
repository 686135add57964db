WITH {{classes}}, {{submissions}},
taken AS (
    SELECT *, CASE WHEN upper(course_id) LIKE 'ENC%' THEN 'English' ELSE 'Maths' END AS subject
    FROM regular WHERE upper(course_id) LIKE 'ENC%' OR upper(course_id) LIKE 'MAC%'
),
first_course AS (
    SELECT * FROM taken
    QUALIFY row_number() OVER (PARTITION BY student_id, subject ORDER BY eff_term, enrollment_isn) = 1
),
judged AS (
    SELECT f.subject, CASE WHEN trim(s.dev_ed_code) = '' THEN 'Pre-SB1720' ELSE s.dev_ed_code END AS dev_ed_code,
           EXISTS (
               SELECT 1 FROM placement_tests p
               WHERE rtrim(p.student_id) = f.student_id AND upper(rtrim(p.status)) IN ('F', 'Z')
                 AND (f.subject = 'English' AND upper(rtrim(p.area)) IN ('ENG', 'REA')
                      OR f.subject = 'Maths' AND upper(rtrim(p.area)) = 'MAT')
           ) AS placement_passed, upper(rtrim(g.grade)) AS grade
    FROM first_course f LEFT JOIN latest_submission s USING (student_id) LEFT JOIN class_grades g USING (enrollment_isn)
),
counted AS (
    SELECT subject, dev_ed_code, placement_passed, count(*) AS students,
           count(*) FILTER (grade IN ('A', 'B', 'C', 'D', 'F', 'W', 'I')) AS graded,
           count(*) FILTER (grade IN ('A', 'B', 'C', 'D')) AS passed
    FROM judged GROUP BY ALL
)
SELECT *, passed / nullif(graded, 0) AS pass_rate FROM counted
