WITH t AS (SELECT DISTINCT term_isn, rtrim(student_id) AS student_id, term, gpa FROM student_terms WHERE gpa > 0)
SELECT term, count(DISTINCT student_id) AS students, avg(gpa) AS mean_gpa, min(gpa) AS min_gpa, max(gpa) AS max_gpa
FROM t GROUP BY term
