-- Shared latest submitted state record of each student.
xwalk AS (
    SELECT rtrim(field_values[1]) AS state_term, field_values[2] AS term
    FROM code_tables
    WHERE upper(rtrim(table_name)) = 'TERM-XWALK' AND field_values[1] IS NOT NULL AND field_values[2] IS NOT NULL
),
rows AS (
    SELECT DISTINCT rtrim(student_id) AS student_id, state_term, dev_ed_code, batch
    FROM state_submissions WHERE upper(rtrim(batch)) = 'S'
),
mapped AS (
    SELECT r.student_id, x.term, upper(rtrim(r.dev_ed_code)) AS code
    FROM rows r JOIN xwalk x ON rtrim(r.state_term) = x.state_term
),
latest_submission AS (
    SELECT student_id, term, dev_ed_code, submissions FROM (
        SELECT student_id, term, code AS dev_ed_code, count(*) OVER (PARTITION BY student_id) AS submissions,
               row_number() OVER (PARTITION BY student_id ORDER BY term DESC, code DESC NULLS LAST) AS rn
        FROM mapped
    ) WHERE rn = 1
)
