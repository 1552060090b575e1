SELECT date_trunc('hour', attempt_date) AS window_start, count(*) AS attempts, count(*) FILTER (score >= 60) AS passed,
       round(10 * sum(score) / count(score)) / 10 AS avg_score
FROM quiz_attempt WHERE recorded_at <= attempt_date + INTERVAL 24 HOUR
GROUP BY window_start
