-- Shared opening of the cohort queries: qualifying credentials at each
-- student's picked school, one row per credential and student record.
WITH schools AS (
    SELECT rtrim(inst_id) AS inst_id, school_code, school_name
    FROM institutions
    WHERE upper(rtrim(sector)) = 'S'
      AND (starts_with(school_code, '16') OR starts_with(school_code, '45'))
),
creds AS (
    SELECT c.credential_isn, rtrim(c.student_id) AS student_id, rtrim(c.inst_id) AS inst_id,
           c.grad_dt, c.diploma_type, s.school_code, s.school_name
    FROM credentials c
    JOIN schools s ON rtrim(c.inst_id) = s.inst_id
    WHERE upper(rtrim(c.credential_cd)) = 'HC'
      AND substring(c.grad_dt, 5, 2) IN ('05', '06')
      AND substring(c.grad_dt, 1, 4) IN ('2013', '2014', '2015', '2016')
      AND EXISTS (SELECT 1 FROM students st WHERE rtrim(st.student_id) = rtrim(c.student_id))
),
pick AS (
    SELECT student_id, max(inst_id) AS inst_id FROM creds GROUP BY student_id
),
detail AS (
    SELECT c.credential_isn, st.record_id, c.student_id, c.school_code, c.school_name, c.grad_dt,
           c.diploma_type, st.sex, st.ethnicity_flag, st.races, st.prev_ids,
           st.cr_appl_dt, st.cr_readmit_term, st.vc_readmit_term, st.vc_appl_dt, st.ba_appl_dt,
           st.ba_readmit_term
    FROM creds c
    JOIN pick p ON p.student_id = c.student_id AND p.inst_id = c.inst_id
    JOIN students st ON rtrim(st.student_id) = c.student_id
)
