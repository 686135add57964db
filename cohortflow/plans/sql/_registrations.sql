-- Shared opening: class registrations that were not dropped, exact repeats once.
registered AS (
    SELECT DISTINCT enrollment_isn, student_id, course_id, eff_term
    FROM class_enrollments WHERE upper(rtrim(txn_type)) <> 'D'
)
