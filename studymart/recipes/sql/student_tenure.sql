SELECT student_id, DATE '2025-12-31' AS last_full_day, (last_full_day - signup_date)::INT AS tenure_days FROM student
