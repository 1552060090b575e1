SELECT student_id, quiz_id, time_spent_seconds,
       CASE WHEN time_spent_seconds < 300 THEN '1. Under 5 min'
            WHEN time_spent_seconds < 600 THEN '2. 5-10 min'
            ELSE '3. Over 10 min' END AS time_bucket
FROM quiz_attempt
