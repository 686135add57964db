{{cohort}}, {{classes}}, {{awards}}, {{attendance}}, {{eligibility}}, {{report}}
SELECT CAST(substring(grad_dt, 1, 4) AS INTEGER) AS grad_year, highest_award, count(*) AS graduates,
       sum(award_count) AS awards
FROM report GROUP BY 1, 2
