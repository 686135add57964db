-- Shared entering students: first regular term, and who earned awards when.
entrant AS (SELECT student_id, min(eff_term) AS entry_term FROM regular GROUP BY student_id),
earned AS (
    SELECT rtrim(student_id) AS student_id, grad_term FROM objectives WHERE trim(grad_term) <> ''
)
