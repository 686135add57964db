WITH {{registrations}},
points(grade, value) AS (VALUES ('A', 4), ('B', 3), ('C', 2), ('D', 1), ('F', 0), ('W', NULL), ('I', NULL)),
attempt AS (
    SELECT rtrim(r.student_id) AS student_id, r.eff_term, g.credit_hours AS hours, p.grade, p.value
    FROM registered r JOIN class_grades g USING (enrollment_isn) JOIN points p ON p.grade = upper(rtrim(g.grade))
),
applied AS (SELECT DISTINCT rtrim(student_id) AS student_id, aid_year FROM aid_applications),
summed AS (
    SELECT a.student_id, a.aid_year, coalesce(sum(t.hours), 0.0)::DOUBLE AS attempted_hours,
           coalesce(sum(t.hours) FILTER (t.grade IN ('A', 'B', 'C', 'D')), 0.0)::DOUBLE AS completed_hours,
           sum(t.hours * t.value) / nullif(sum(t.hours) FILTER (t.value IS NOT NULL), 0) AS gpa
    FROM applied a LEFT JOIN attempt t
      ON t.student_id = a.student_id AND t.eff_term < (a.aid_year - 1)::VARCHAR || '3'
    GROUP BY a.student_id, a.aid_year
)
SELECT *, attempted_hours = 0 OR (completed_hours / attempted_hours >= 0.67 AND coalesce(gpa, 0) >= 2.0) AS meets_progress
FROM summed
