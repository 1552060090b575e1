SELECT student_id, count(*) AS attempts FROM quiz_attempt WHERE student_id IS NOT NULL
GROUP BY student_id ORDER BY attempts DESC, student_id LIMIT 10
