{{cohort}}, {{classes}}, {{awards}}, {{attendance}}, {{eligibility}}, {{report}}
SELECT * FROM report
