WITH {{classes}}
SELECT enrollment_isn, student_id, course_id, eff_term FROM dual
