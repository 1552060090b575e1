SELECT * EXCLUDE (recorded_at), min(recorded_at) AS recorded_at FROM quiz_attempt GROUP BY ALL
