SELECT rtrim(student_id) AS student_id, count(*) AS records, list_sort(list(record_id)) AS record_ids
FROM students GROUP BY 1 HAVING count(*) >= 2
