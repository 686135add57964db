{{cohort}}, {{awards}}
SELECT b.student_id, b.record_id, b.grad_dt, b.diploma_type, best.highest_award
FROM base b LEFT JOIN best USING (student_id)
