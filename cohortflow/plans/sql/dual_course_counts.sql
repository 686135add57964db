WITH {{classes}}
SELECT course_id, count(*) AS dual_classes, count(DISTINCT student_id) AS dual_students,
       min(eff_term) AS first_term, max(eff_term) AS last_term
FROM dual GROUP BY course_id
