SELECT student_id::TEXT AS student_id, quiz_id::TEXT AS quiz_id, attempt_date::DATE AS attempt_day,
       (attempt_number > 1)::INT AS is_retake
FROM quiz_attempt
