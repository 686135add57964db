{{cohort}}, {{classes}}, {{awards}}, {{attendance}}, {{eligibility}}, {{report}}
SELECT CAST(left(grad_dt, 4) AS INTEGER) AS grad_year, count(*) AS graduates,
       count(*) FILTER (attendance_status IS NOT NULL) AS applicants,
       count(*) FILTER (attendance_status IS NOT NULL AND first_term <> 'Never') AS first_term_enrollees,
       count(*) FILTER (attendance_status IS NOT NULL AND first_term <> 'Never' AND award_count > 0) AS award_earners
FROM report GROUP BY 1
