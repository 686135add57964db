WITH c AS (SELECT DISTINCT * FROM class_enrollments)
SELECT course_id, eff_term,
       count(DISTINCT enrollment_isn) FILTER (WHERE upper(rtrim(txn_type)) <> 'D') AS registrations,
       count(DISTINCT enrollment_isn) FILTER (WHERE upper(rtrim(txn_type)) = 'D') AS drops,
       count(DISTINCT rtrim(student_id)) FILTER (WHERE upper(rtrim(txn_type)) <> 'D') AS students
FROM c GROUP BY course_id, eff_term
