SELECT student_id, strftime(signup_date, '%Y-%m') AS signup_cohort FROM student
