{{cohort}}, {{classes}},
pairs AS (SELECT DISTINCT student_id, grad_dt FROM detail)
SELECT p.student_id, p.grad_dt,
       coalesce((SELECT max(d.eff_term) FROM dual d WHERE d.student_id = p.student_id), 'Never') AS last_dual_term,
       coalesce((SELECT min(r.eff_term) FROM regular r WHERE r.student_id = p.student_id
                 AND substring(r.eff_term, 1, 4) >= substring(p.grad_dt, 1, 4)), 'Never') AS first_term,
       coalesce((SELECT max(r.eff_term) FROM regular r WHERE r.student_id = p.student_id
                 AND substring(r.eff_term, 1, 4) >= substring(p.grad_dt, 1, 4)), 'Never') AS last_term
FROM pairs p
