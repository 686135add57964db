-- Shared attendance inputs: span of the base row and the no-show window.
span AS (
    SELECT b.student_id,
           coalesce((SELECT max(d.eff_term) FROM dual d WHERE d.student_id = b.student_id), 'Never') AS last_dual_term,
           coalesce((SELECT min(r.eff_term) FROM regular r WHERE r.student_id = b.student_id
                     AND substring(r.eff_term, 1, 4) >= substring(b.grad_dt, 1, 4)), 'Never') AS first_term,
           coalesce((SELECT max(r.eff_term) FROM regular r WHERE r.student_id = b.student_id
                     AND substring(r.eff_term, 1, 4) >= substring(b.grad_dt, 1, 4)), 'Never') AS last_term
    FROM base b
),
attendance AS (
    SELECT b.student_id,
           CASE WHEN s.last_term <> 'Never' THEN 'Attended'
                WHEN b.cr_appl_dt BETWEEN w.lo AND w.hi OR b.cr_readmit_term BETWEEN w.lo AND w.hi
                  OR b.vc_readmit_term BETWEEN w.lo AND w.hi OR b.vc_appl_dt BETWEEN w.lo AND w.hi
                  OR b.ba_appl_dt BETWEEN w.lo AND w.hi OR b.ba_readmit_term BETWEEN w.lo AND w.hi
                  OR (s.last_dual_term <> 'Never' AND EXISTS (
                      SELECT 1 FROM objectives o
                      WHERE rtrim(o.student_id) = b.student_id AND o.program_id IS NOT NULL
                        AND rtrim(o.program_id) <> '3408' AND o.eff_term > s.last_dual_term))
                THEN 'No Show'
           END AS attendance_status
    FROM base b
    JOIN span s USING (student_id)
    CROSS JOIN LATERAL (
        SELECT CAST(substring(b.grad_dt, 1, 4) AS INTEGER)::VARCHAR || '3' AS lo,
               (CAST(substring(b.grad_dt, 1, 4) AS INTEGER) + 1)::VARCHAR || '3' AS hi
    ) w
)
