WITH types AS (
    SELECT upper(rtrim(credit_type)) AS credit_type, count(DISTINCT enrollment_isn) AS class_rows
    FROM class_enrollments GROUP BY 1
),
lookup AS (
    SELECT upper(rtrim(field_values[1])) AS credit_type, field_values[8] AS counts_as_credit
    FROM code_tables
    WHERE upper(rtrim(table_name)) = 'CRED-TYPE' AND upper(rtrim(status)) = 'A' AND field_values[1] IS NOT NULL
)
SELECT t.credit_type, l.counts_as_credit, t.class_rows
FROM types t LEFT JOIN lookup l ON l.credit_type = t.credit_type
