SELECT row_number() OVER (ORDER BY attempt_date, student_id, quiz_id, attempt_number, score, time_spent_seconds, recorded_at)
           AS attempt_key, *
FROM quiz_attempt
