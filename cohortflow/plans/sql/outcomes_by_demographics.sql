{{cohort}}, {{classes}}, {{awards}}, {{attendance}}, {{eligibility}}, {{report}}
SELECT CAST(substring(grad_dt, 1, 4) AS INTEGER) AS grad_year, gender, ethnicity,
       count(*) AS graduates,
       count(*) FILTER (WHERE attendance_status = 'Attended') AS attended,
       count(*) FILTER (WHERE attendance_status = 'No Show') AS no_shows,
       sum(award_count) AS awards, avg(latest_gpa) AS mean_gpa
FROM report GROUP BY 1, 2, 3
