WITH {{submissions}}
SELECT student_id, term, dev_ed_code, submissions FROM latest_submission
