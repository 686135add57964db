WITH o AS (
    SELECT DISTINCT objective_isn, program_id, award_type, rtrim(student_id) AS sid,
           coalesce(trim(grad_term) <> '', false) AS earned
    FROM objectives
)
SELECT program_id, award_type, count(*) AS objectives, count(*) FILTER (WHERE earned) AS earned,
       count(DISTINCT sid) AS students, count(DISTINCT sid) FILTER (WHERE earned) AS earners
FROM o GROUP BY program_id, award_type
