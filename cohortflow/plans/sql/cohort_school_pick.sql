{{cohort}}
SELECT student_id, inst_id FROM pick
