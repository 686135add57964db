WITH rows AS (
    SELECT DISTINCT student_id, state_term, dev_ed_code, batch FROM state_submissions
)
SELECT c.code_id, c.field_values[1] AS state_term, c.field_values[2] AS term,
       (SELECT count(*) FROM rows r WHERE rtrim(r.state_term) = rtrim(c.field_values[1])) AS records
FROM code_tables c
WHERE upper(rtrim(c.table_name)) = 'TERM-XWALK' AND c.field_values[1] IS NOT NULL AND c.field_values[2] IS NOT NULL
