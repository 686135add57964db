{{cohort}},
pairs AS (SELECT DISTINCT student_id, CAST(substring(grad_dt, 1, 4) AS INTEGER) + 1 AS aid_year FROM detail)
SELECT DISTINCT p.student_id, p.aid_year,
       CASE WHEN p.aid_year NOT BETWEEN 2014 AND 2017 THEN NULL
            WHEN a.application_id IS NULL THEN 'No FAFSA'
            WHEN upper(rtrim(a.pell_flag)) = 'Y' THEN 'Pell Eligible'
            WHEN a.pell_flag IS NULL THEN 'Not Pell Eligible'
       END AS pell_status
FROM pairs p
LEFT JOIN aid_applications a
  ON rtrim(a.student_id) = p.student_id AND a.aid_year = p.aid_year AND p.aid_year BETWEEN 2014 AND 2017
