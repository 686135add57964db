{{cohort}}, {{classes}}, {{awards}}, {{attendance}}
SELECT student_id, attendance_status FROM attendance
