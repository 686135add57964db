{{cohort}}
SELECT DISTINCT record_id, student_id, prev_ids[1] AS prev_id_1, prev_ids[2] AS prev_id_2,
       prev_ids[3] AS prev_id_3, prev_ids[4] AS prev_id_4
FROM detail
