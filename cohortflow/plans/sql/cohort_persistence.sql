{{cohort}}, {{classes}}, {{awards}}, {{attendance}}, {{eligibility}}, {{report}},
years AS (
    SELECT DISTINCT CAST(substring(grad_dt, 1, 4) AS INTEGER) AS grad_year FROM report
),
grid AS (SELECT y.grad_year, CAST(k.years_after AS INTEGER) AS years_after FROM years y, (SELECT unnest(range(1, 5)) AS years_after) k)
SELECT g.grad_year, g.years_after,
       (SELECT count(*) FROM report r WHERE CAST(substring(r.grad_dt, 1, 4) AS INTEGER) = g.grad_year) AS graduates,
       (SELECT count(*) FROM report r
        WHERE CAST(substring(r.grad_dt, 1, 4) AS INTEGER) = g.grad_year
          AND EXISTS (SELECT 1 FROM regular x WHERE x.student_id = r.student_id
                      AND starts_with(x.eff_term, CAST(g.grad_year + g.years_after AS VARCHAR)))) AS enrolled
FROM grid g
