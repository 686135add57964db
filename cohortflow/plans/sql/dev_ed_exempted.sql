{{cohort}},
pairs AS (SELECT DISTINCT student_id, grad_dt FROM detail)
SELECT p.student_id, p.grad_dt,
       CASE WHEN EXISTS (
           SELECT 1 FROM placement_tests t
           WHERE rtrim(t.student_id) = p.student_id
             AND upper(rtrim(t.area)) IN ('REA', 'MAT', 'ENG')
             AND upper(rtrim(t.status)) IN ('F', 'Z'))
       THEN 'Exempted' ELSE 'Not Exempted' END AS dev_ed_exempted,
       CAST(substring(p.grad_dt, 1, 4) AS INTEGER) + 1 AS aid_year
FROM pairs p
