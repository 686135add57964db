SELECT credential_isn, student_id, grad_dt,
       CASE WHEN grad_dt IS NULL OR trim(grad_dt) = '' THEN 'missing' ELSE 'malformed' END AS problem
FROM credentials
WHERE NOT coalesce(regexp_full_match(grad_dt, '[0-9]{8}') AND try_strptime(grad_dt, '%Y%m%d') IS NOT NULL, false)
