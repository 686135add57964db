WITH {{classes}}, {{entrants}},
loads AS (
    SELECT rtrim(student_id) AS student_id, term, sum(credit_hours) AS hours
    FROM (SELECT DISTINCT * FROM student_terms) GROUP BY ALL
),
rows AS (
    SELECT e.student_id, e.entry_term, coalesce(l.hours >= 12, false) AS full_time, y.years,
           (e.entry_term[1:4]::int + y.years)::text || e.entry_term[5:] AS end_term
    FROM entrant e LEFT JOIN loads l ON l.student_id = e.student_id AND l.term = e.entry_term
    CROSS JOIN (VALUES (2), (3), (4)) y(years)
),
counted AS (
    SELECT entry_term, full_time, years, count(*) AS entrants,
           count(*) FILTER (EXISTS (SELECT 1 FROM earned o WHERE o.student_id = rows.student_id
                                    AND o.grad_term >= entry_term AND o.grad_term < end_term)) AS graduates
    FROM rows WHERE end_term <= (SELECT max(eff_term) FROM regular) GROUP BY ALL
)
SELECT *, graduates / entrants AS graduation_rate FROM counted
