SELECT student_name, title AS course_title, count(*) AS attempts, round(10 * sum(score) / count(*)) / 10 AS avg_score
FROM loaded_attempts GROUP BY ALL
ORDER BY avg_score DESC, student_name, course_title LIMIT 10
