WITH {{classes}}, {{entrants}},
born AS (
    SELECT rtrim(s.student_id) AS student_id, min(b.birth_dt[1:4]::int) AS birth_year
    FROM students s JOIN birth_dates b USING (record_id)
    WHERE regexp_full_match(b.birth_dt, '[0-9]{8}') AND try_strptime(b.birth_dt, '%Y%m%d') IS NOT NULL
    GROUP BY ALL
),
gpa AS (
    SELECT rtrim(student_id) AS student_id, gpa,
           row_number() OVER (PARTITION BY rtrim(student_id) ORDER BY term DESC, gpa DESC) AS rn
    FROM student_terms WHERE gpa > 0
),
rows AS (
    SELECT e.*, e.entry_term[1:4]::int AS entry_year, e.entry_term[1:4]::int - b.birth_year AS age, g.gpa
    FROM entrant e LEFT JOIN born b USING (student_id) LEFT JOIN gpa g ON g.student_id = e.student_id AND g.rn = 1
)
SELECT entry_year,
       CASE WHEN age IS NULL OR age < 0 THEN 'unknown' WHEN age < 18 THEN 'under 18' WHEN age < 25 THEN '18-24'
            WHEN age < 40 THEN '25-39' ELSE '40 and over' END AS age_band,
       count(*) AS entrants,
       count(*) FILTER (EXISTS (SELECT 1 FROM regular c WHERE c.student_id = rows.student_id
                                AND c.eff_term[1:4]::int = entry_year + 1)) AS returned,
       count(*) FILTER (EXISTS (SELECT 1 FROM earned o WHERE o.student_id = rows.student_id
                                AND o.grad_term >= entry_term)) AS award_earners,
       avg(gpa) AS mean_gpa
FROM rows GROUP BY ALL
