{{cohort_statewide}}, {{classes}}, {{awards}}, {{attendance}}, {{eligibility}}, {{report}}
SELECT *, substring(school_code, 1, 2) AS county FROM report
