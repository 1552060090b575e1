-- One row per student, quiz and attempt number, with its highest score.
SELECT student_id, quiz_id, attempt_number, max(score) AS score
FROM quiz_attempt WHERE student_id IS NOT NULL AND quiz_id IS NOT NULL AND attempt_number IS NOT NULL AND score IS NOT NULL
GROUP BY ALL
