SELECT min(attempt_date)::DATE AS first_day, max(attempt_date)::DATE AS last_day FROM quiz_attempt
