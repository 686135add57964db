-- Shared report rows, one per cohort student.
ethnic AS (
    SELECT credential_isn, record_id,
           list_filter(list_transform(races, lambda x: upper(rtrim(x))), lambda x: x IN ('W', 'A', 'B', 'I', 'P')) AS counted
    FROM detail
),
chosen AS (
    SELECT * FROM (
        SELECT d.*, e.code AS dev_ed_code,
               row_number() OVER (PARTITION BY d.student_id
                   ORDER BY d.grad_dt DESC NULLS LAST, d.diploma_type ASC NULLS LAST,
                            e.code ASC NULLS LAST, d.record_id ASC NULLS LAST) AS rn2
        FROM detail d LEFT JOIN eligibility e USING (student_id)
    ) WHERE rn2 = 1
),
report AS (
    SELECT c.student_id, c.sex AS gender,
           if(upper(rtrim(c.ethnicity_flag)) IS NOT DISTINCT FROM 'H', 'H',
              if(len(et.counted) > 1, 'M', coalesce(et.counted[1], 'X'))) AS ethnicity,
           c.school_name, c.school_code, c.grad_dt, c.diploma_type,
           CASE c.dev_ed_code WHEN 'Y' THEN 'Eligible' WHEN 'N' THEN 'Not Eligible'
                WHEN 'D' THEN 'Eligible, already completed some Dev-Ed Courses'
                WHEN 'W' THEN 'Unknown' WHEN 'X' THEN 'Not Applicable' END AS dev_ed_eligibility,
           CASE WHEN EXISTS (
               SELECT 1 FROM placement_tests t
               WHERE rtrim(t.student_id) = c.student_id AND upper(rtrim(t.area)) IN ('REA', 'MAT', 'ENG')
                 AND upper(rtrim(t.status)) IN ('F', 'Z'))
           THEN 'Exempted' ELSE 'Not Exempted' END AS dev_ed_exempted,
           s.last_dual_term, s.first_term, s.last_term,
           best.highest_award,
           (SELECT count(DISTINCT o.objective_isn) FROM objectives o
            WHERE rtrim(o.student_id) = c.student_id AND trim(o.grad_term) <> '') AS award_count,
           att.attendance_status,
           (SELECT gpa FROM (
                SELECT gpa, row_number() OVER (ORDER BY term DESC, gpa DESC) AS rn
                FROM student_terms t WHERE rtrim(t.student_id) = c.student_id AND t.gpa > 0) WHERE rn = 1) AS latest_gpa
    FROM chosen c
    JOIN ethnic et ON et.credential_isn = c.credential_isn AND et.record_id = c.record_id
    JOIN span s ON s.student_id = c.student_id
    JOIN attendance att ON att.student_id = c.student_id
    LEFT JOIN best ON best.student_id = c.student_id
)
