-- Shared class classification: dual and regular flags per class row.
qx AS (
    SELECT rtrim(applied_student_id) AS sid, upper(rtrim(substring(course_ref, 1, 10))) AS course,
           rtrim(eff_term) AS term, student_id
    FROM fee_exemptions
    WHERE upper(rtrim(fee_type)) = 'MATR'
      AND (rtrim(substring(upper(exemption_cd), 1, 2)) IN ('D', 'DL', 'DF', 'E')
           OR substring(upper(rtrim(exemption_cd)), 1, 4) = 'VOCD')
),
credit_ok AS (
    SELECT DISTINCT upper(rtrim(field_values[1])) AS credit_type
    FROM code_tables
    WHERE upper(rtrim(table_name)) = 'CRED-TYPE' AND upper(rtrim(status)) = 'A'
      AND upper(rtrim(field_values[8])) = 'Y'
),
flagged AS (
    SELECT c.enrollment_isn, rtrim(c.student_id) AS student_id, c.course_id, c.eff_term,
           coalesce(upper(rtrim(c.txn_type)) <> 'D', false) AS active,
           EXISTS (SELECT 1 FROM qx WHERE qx.sid = rtrim(c.student_id)
                   AND qx.course = upper(rtrim(c.course_id)) AND qx.term = rtrim(c.eff_term)) AS has_exemption,
           EXISTS (SELECT 1 FROM qx WHERE qx.sid = rtrim(c.student_id)
                   AND qx.course = upper(rtrim(c.course_id)) AND qx.term = rtrim(c.eff_term)
                   AND qx.student_id IS NULL) AS has_null_exemption,
           upper(rtrim(c.credit_type)) IN (SELECT credit_type FROM credit_ok) AS college
    FROM class_enrollments c
),
dual AS (
    SELECT DISTINCT enrollment_isn, student_id, course_id, eff_term FROM flagged
    WHERE active AND has_exemption
),
regular AS (
    SELECT DISTINCT enrollment_isn, student_id, course_id, eff_term FROM flagged
    WHERE active AND coalesce(college, false) AND (NOT has_exemption OR has_null_exemption)
)
