WITH {{registrations}},
taken AS (SELECT DISTINCT rtrim(student_id) AS student_id, rtrim(course_id) AS course_id, eff_term FROM registered),
ordered AS (SELECT *, dense_rank() OVER (PARTITION BY student_id ORDER BY eff_term) AS n FROM taken),
leaving AS (
    SELECT a.* FROM ordered a
    WHERE EXISTS (SELECT 1 FROM ordered b WHERE b.student_id = a.student_id AND b.n = a.n + 1)
)
SELECT a.course_id, b.course_id AS next_course_id, count(*) AS moves, count(DISTINCT a.student_id) AS students,
       count(*) / any_value(l.total) AS share
FROM leaving a
JOIN ordered b ON b.student_id = a.student_id AND b.n = a.n + 1
JOIN (SELECT course_id, count(*) AS total FROM leaving GROUP BY course_id) l ON l.course_id = a.course_id
GROUP BY a.course_id, b.course_id
