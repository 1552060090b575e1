SELECT quiz_id, attempt_number, count(*) AS attempts FROM quiz_attempt GROUP BY ALL
