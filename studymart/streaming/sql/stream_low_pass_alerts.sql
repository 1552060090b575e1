SELECT quiz_id, window_start, count(*) AS attempts, count(*) FILTER (score >= 60) AS passed
FROM (SELECT quiz_id, score, attempt_date::DATE - unnest(range(7))::INT AS window_start FROM quiz_attempt)
WHERE quiz_id IS NOT NULL AND window_start IS NOT NULL AND score IS NOT NULL
GROUP BY quiz_id, window_start
HAVING attempts >= 10 AND passed < 0.4 * attempts
