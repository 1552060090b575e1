-- Without the generated keys.
SELECT student_id AS student_key, instructor_id AS instructor_key, quiz_id AS quiz_key,
       strftime(attempt_day, '%Y%m%d')::INT AS date_key,
       score, max_score, time_spent_seconds, attempt_number, pass_flag, course_id, version_no
FROM loaded_attempts
