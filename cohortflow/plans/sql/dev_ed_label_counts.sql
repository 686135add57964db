{{cohort}}, {{classes}}, {{awards}}, {{attendance}}, {{eligibility}}, {{report}}
SELECT school_code, dev_ed_eligibility, dev_ed_exempted, count(*) AS graduates
FROM report GROUP BY 1, 2, 3
