-- Shared dev-ed eligibility code rows per cohort student.
xwalk AS (
    SELECT rtrim(field_values[1]) AS state_term, field_values[2] AS term
    FROM code_tables
    WHERE upper(rtrim(table_name)) = 'TERM-XWALK' AND field_values[1] IS NOT NULL AND field_values[2] IS NOT NULL
),
submitted AS (
    SELECT rtrim(s.student_id) AS student_id, x.term, upper(rtrim(s.dev_ed_code)) AS code
    FROM state_submissions s JOIN xwalk x ON rtrim(s.state_term) = x.state_term
    WHERE upper(rtrim(s.batch)) = 'S'
),
latest_sub AS (
    SELECT student_id, CASE WHEN code = '' THEN 'Pre-SB1720' ELSE code END AS code FROM (
        SELECT student_id, code,
               row_number() OVER (PARTITION BY student_id ORDER BY term DESC, code DESC NULLS LAST) AS rn
        FROM submitted
    ) WHERE rn = 1
),
build AS (
    SELECT DISTINCT rtrim(student_id) AS student_id, upper(rtrim(dev_ed_code)) AS code
    FROM state_submissions WHERE upper(rtrim(batch)) = 'B'
),
eligibility AS (
    SELECT i.student_id, l.code FROM (SELECT DISTINCT student_id FROM detail) i JOIN latest_sub l USING (student_id)
    UNION ALL
    SELECT i.student_id, b.code FROM (SELECT DISTINCT student_id FROM detail) i LEFT JOIN build b USING (student_id)
    WHERE NOT EXISTS (SELECT 1 FROM latest_sub l WHERE l.student_id = i.student_id)
)
