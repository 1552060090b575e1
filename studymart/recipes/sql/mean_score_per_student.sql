SELECT student_id, round(10 * sum(score) / count(score)) / 10 AS avg_score FROM quiz_attempt GROUP BY ALL
