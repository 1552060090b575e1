SELECT quiz_id, round(1000 * sum((score >= 60)::INT) / count(score)) / 10 AS pass_rate_pct FROM quiz_attempt GROUP BY ALL
