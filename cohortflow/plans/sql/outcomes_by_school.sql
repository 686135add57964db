{{cohort}}, {{classes}}, {{awards}}, {{attendance}}, {{eligibility}}, {{report}}
SELECT school_code, school_name, CAST(substring(grad_dt, 1, 4) AS INTEGER) AS grad_year,
       count(*) AS graduates,
       count(*) FILTER (WHERE dev_ed_exempted = 'Exempted') AS exempted,
       count(*) FILTER (WHERE last_dual_term <> 'Never') AS dual,
       count(*) FILTER (WHERE attendance_status = 'Attended') AS attended,
       count(*) FILTER (WHERE attendance_status = 'No Show') AS no_shows,
       count(*) FILTER (WHERE award_count > 0) AS with_award,
       avg(latest_gpa) AS mean_gpa
FROM report GROUP BY 1, 2, 3
