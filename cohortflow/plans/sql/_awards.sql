-- Shared award ranks, earned objectives and each cohort student's base row.
ranks AS (
    SELECT DISTINCT e.field_values[1] AS award_type,
           CAST(CASE WHEN trim(e.field_values[8]) = '' THEN '0' ELSE trim(e.field_values[8]) END AS INTEGER) AS award_rank
    FROM code_tables e
    WHERE upper(rtrim(e.table_name)) = 'AWARD-LVL' AND upper(rtrim(e.status)) = 'A'
      AND e.field_values[1] IS NOT NULL AND e.field_values[8] IS NOT NULL
      AND EXISTS (
          SELECT 1 FROM programs p
          WHERE upper(rtrim(p.award_type)) = upper(rtrim(e.field_values[1]))
            AND trim(p.eff_term) <> '' AND trim(p.end_term) = '')
),
earned AS (
    SELECT DISTINCT objective_isn, rtrim(student_id) AS student_id, award_type
    FROM objectives WHERE trim(grad_term) <> ''
),
best AS (
    SELECT student_id, award_type AS highest_award FROM (
        SELECT e.student_id, r.award_type,
               row_number() OVER (PARTITION BY e.student_id ORDER BY r.award_rank DESC, r.award_type ASC) AS rn
        FROM earned e JOIN ranks r ON upper(rtrim(r.award_type)) = upper(rtrim(e.award_type))
    ) WHERE rn = 1
),
base AS (
    SELECT * FROM (
        SELECT d.*, row_number() OVER (PARTITION BY student_id
                   ORDER BY grad_dt DESC NULLS LAST, diploma_type ASC NULLS LAST, record_id ASC NULLS LAST) AS rn
        FROM detail d
    ) WHERE rn = 1
)
