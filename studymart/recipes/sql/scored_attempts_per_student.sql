SELECT student_id, count(score) AS scored_attempts FROM student LEFT JOIN quiz_attempt USING (student_id) GROUP BY ALL
