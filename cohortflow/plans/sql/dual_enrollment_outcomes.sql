{{cohort}}, {{classes}}, {{awards}}, {{attendance}}, {{eligibility}}, {{report}}
SELECT CAST(substring(grad_dt, 1, 4) AS INTEGER) AS grad_year, last_dual_term <> 'Never' AS was_dual,
       count(*) AS graduates, count(*) FILTER (WHERE attendance_status = 'Attended') AS attended,
       (count(*) FILTER (WHERE attendance_status = 'Attended'))::DOUBLE / count(*) AS attend_rate,
       avg(award_count) AS mean_awards, avg(latest_gpa) AS mean_gpa
FROM report GROUP BY 1, 2
