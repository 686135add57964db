{{cohort}},
ids AS (SELECT DISTINCT student_id FROM detail),
ranked AS (
    SELECT rtrim(student_id) AS student_id, gpa,
           row_number() OVER (PARTITION BY rtrim(student_id) ORDER BY term DESC, gpa DESC) AS rn
    FROM student_terms WHERE gpa > 0
)
SELECT i.student_id, r.gpa AS latest_gpa
FROM ids i LEFT JOIN ranked r ON r.student_id = i.student_id AND r.rn = 1
