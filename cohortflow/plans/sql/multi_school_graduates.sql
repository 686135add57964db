WITH schools AS (
    SELECT rtrim(inst_id) AS inst_id FROM institutions
    WHERE upper(rtrim(sector)) = 'S' AND (starts_with(school_code, '16') OR starts_with(school_code, '45'))
),
q AS (
    SELECT rtrim(c.student_id) AS student_id, rtrim(c.inst_id) AS inst_id, c.grad_dt
    FROM credentials c JOIN schools s ON rtrim(c.inst_id) = s.inst_id
    WHERE upper(rtrim(c.credential_cd)) = 'HC' AND substring(c.grad_dt, 5, 2) IN ('05', '06')
      AND substring(c.grad_dt, 1, 4) IN ('2013', '2014', '2015', '2016')
      AND EXISTS (SELECT 1 FROM students st WHERE rtrim(st.student_id) = rtrim(c.student_id))
)
SELECT student_id, count(DISTINCT inst_id) AS schools, max(inst_id) AS picked_inst_id,
       arg_max(inst_id, (grad_dt, inst_id)) AS latest_inst_id
FROM q GROUP BY student_id HAVING count(DISTINCT inst_id) >= 2
