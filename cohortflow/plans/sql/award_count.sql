{{cohort}},
ids AS (SELECT DISTINCT student_id FROM detail)
SELECT i.student_id,
       (SELECT count(DISTINCT o.objective_isn) FROM objectives o
        WHERE rtrim(o.student_id) = i.student_id AND trim(o.grad_term) <> '') AS award_count
FROM ids i
