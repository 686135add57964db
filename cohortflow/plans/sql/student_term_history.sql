WITH t AS (SELECT DISTINCT term_isn, rtrim(student_id) AS student_id, term, gpa FROM student_terms)
SELECT student_id, min(term) AS first_term, max(term) AS last_term, count(DISTINCT term) AS terms,
       count(*) FILTER (WHERE gpa > 0) AS gpa_terms, avg(gpa) FILTER (WHERE gpa > 0) AS mean_gpa
FROM t GROUP BY student_id
