WITH per_student AS (
    SELECT rtrim(student_id) AS sid, aid_year, count(*) AS n,
           bool_or(coalesce(upper(rtrim(pell_flag)) = 'Y', false)) AS eligible,
           bool_and(pell_flag IS NULL) AS all_missing
    FROM aid_applications GROUP BY 1, 2
)
SELECT aid_year, count(*) AS applicants, count(*) FILTER (WHERE eligible) AS pell_eligible,
       count(*) FILTER (WHERE all_missing) AS flag_missing, sum(n) AS applications
FROM per_student GROUP BY aid_year
