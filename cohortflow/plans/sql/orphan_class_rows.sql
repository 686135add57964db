SELECT rtrim(c.student_id) AS student_id, count(DISTINCT c.enrollment_isn) AS class_rows,
       min(c.eff_term) AS first_term, max(c.eff_term) AS last_term
FROM class_enrollments c
WHERE NOT EXISTS (SELECT 1 FROM students s WHERE rtrim(s.student_id) = rtrim(c.student_id))
GROUP BY 1
