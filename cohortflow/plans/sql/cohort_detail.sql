{{cohort}}
SELECT credential_isn, record_id, student_id, school_code, school_name, grad_dt, diploma_type, sex,
       ethnicity_flag
FROM detail
