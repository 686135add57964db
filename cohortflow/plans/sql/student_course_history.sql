WITH {{registrations}},
attempt AS (
    SELECT rtrim(r.student_id) AS student_id, rtrim(r.course_id) AS course_id, r.eff_term,
           nullif(upper(rtrim(g.grade)), '') AS grade
    FROM registered r LEFT JOIN class_grades g USING (enrollment_isn)
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY student_id, course_id
                                 ORDER BY grade IS NULL, eff_term DESC, grade) AS place
    FROM attempt
)
SELECT student_id, course_id, count(*) AS attempts,
       max(eff_term) FILTER (place = 1 AND grade IS NOT NULL) AS last_grade_term,
       max(grade) FILTER (place = 1) AS last_grade, count(DISTINCT eff_term) > 1 AS repeated
FROM ranked GROUP BY student_id, course_id
