SELECT student_id, aid_year,
       CASE WHEN upper(rtrim(pell_flag)) = 'Y' THEN 'Pell Eligible'
            WHEN pell_flag IS NULL THEN 'Not Pell Eligible' END AS pell_status,
       applications
FROM (
    SELECT rtrim(student_id) AS student_id, aid_year, pell_flag,
           count(*) OVER (PARTITION BY rtrim(student_id), aid_year) AS applications,
           row_number() OVER (PARTITION BY rtrim(student_id), aid_year
                              ORDER BY transaction_no DESC, application_id DESC) AS rn
    FROM aid_applications
) WHERE rn = 1
