WITH {{classes}}, {{registrations}},
marked AS (
    SELECT r.course_id, r.eff_term, r.enrollment_isn IN (SELECT enrollment_isn FROM dual) AS is_dual,
           upper(rtrim(g.grade)) AS grade
    FROM registered r LEFT JOIN class_grades g USING (enrollment_isn)
),
counted AS (
    SELECT course_id, eff_term, is_dual, count(*) AS registrations,
           count(*) FILTER (grade IN ('A', 'B', 'C', 'D', 'F', 'W', 'I')) AS graded,
           count(*) FILTER (grade IN ('A', 'B', 'C', 'D', 'F')) AS completed,
           count(*) FILTER (grade IN ('A', 'B', 'C', 'D')) AS passed
    FROM marked GROUP BY ALL
)
SELECT *, completed / nullif(graded, 0) AS completion_rate, passed / nullif(completed, 0) AS pass_rate FROM counted
