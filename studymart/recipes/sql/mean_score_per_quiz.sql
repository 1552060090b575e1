SELECT quiz_id, sum(score) / count(score) AS avg_score FROM quiz_attempt GROUP BY ALL
