SELECT student_id AS student_key, student_id, name, strftime(signup_date, '%Y-%m') AS signup_cohort
FROM student_loads WHERE status = 'accepted'
QUALIFY load_no = max(load_no) OVER (PARTITION BY student_id)
