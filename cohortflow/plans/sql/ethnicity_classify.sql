{{cohort}},
races_of AS (
    SELECT credential_isn, record_id, student_id, upper(rtrim(ethnicity_flag)) AS flag,
           list_filter(list_transform(races, lambda x: upper(rtrim(x))), lambda x: x IN ('W', 'A', 'B', 'I', 'P')) AS counted
    FROM detail
)
SELECT credential_isn, record_id, student_id,
       if(flag IS NOT DISTINCT FROM 'H', 'H', if(len(counted) > 1, 'M', coalesce(counted[1], 'X'))) AS ethnicity
FROM races_of
