SELECT student_id, quiz_id, max(score) AS best_score, max(attempt_date) AS latest_at,
       last(score ORDER BY attempt_date, score) AS latest_score, min(attempt_date) FILTER (score >= 60) AS first_pass_at
FROM quiz_attempt WHERE student_id IS NOT NULL AND quiz_id IS NOT NULL AND attempt_date IS NOT NULL AND score IS NOT NULL
GROUP BY student_id, quiz_id
