SELECT e.exemption_isn, e.applied_student_id, e.course_ref, e.eff_term
FROM fee_exemptions e
WHERE upper(rtrim(e.fee_type)) = 'MATR'
  AND (rtrim(substring(upper(e.exemption_cd), 1, 2)) IN ('D', 'DL', 'DF', 'E')
       OR substring(upper(rtrim(e.exemption_cd)), 1, 4) = 'VOCD')
  AND NOT EXISTS (
      SELECT 1 FROM class_enrollments c
      WHERE rtrim(c.student_id) = rtrim(e.applied_student_id)
        AND upper(rtrim(c.course_id)) = upper(rtrim(substring(e.course_ref, 1, 10)))
        AND rtrim(c.eff_term) = rtrim(e.eff_term))
