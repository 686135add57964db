WITH {{classes}},
terms AS (SELECT eff_term FROM regular UNION SELECT eff_term FROM dual)
SELECT t.eff_term,
       (SELECT count(DISTINCT student_id) FROM regular r WHERE r.eff_term = t.eff_term) AS regular_students,
       (SELECT count(DISTINCT student_id) FROM dual d WHERE d.eff_term = t.eff_term) AS dual_students,
       (SELECT count(*) FROM regular r WHERE r.eff_term = t.eff_term) AS regular_classes,
       (SELECT count(*) FROM dual d WHERE d.eff_term = t.eff_term) AS dual_classes
FROM terms t
