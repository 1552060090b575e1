SELECT quiz_id, count(*) FILTER (score >= 60) AS passed FROM quiz_attempt GROUP BY ALL
