-- Each student's highest score on each quiz.
SELECT quiz_id, student_id, max(score) AS best_score
FROM quiz_attempt WHERE student_id IS NOT NULL AND quiz_id IS NOT NULL AND score IS NOT NULL
GROUP BY ALL
