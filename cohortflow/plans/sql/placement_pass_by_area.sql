SELECT upper(rtrim(area)) AS area, upper(rtrim(status)) AS status, count(*) AS tests,
       count(DISTINCT rtrim(student_id)) AS students,
       upper(rtrim(area)) IN ('REA', 'MAT', 'ENG') AND coalesce(upper(rtrim(status)) IN ('F', 'Z'), false) AS qualifies
FROM placement_tests GROUP BY 1, 2
