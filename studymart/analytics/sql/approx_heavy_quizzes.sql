SELECT quiz_id, count(*) AS attempts, (sum(count(*)) OVER ())::BIGINT AS total_attempts
FROM quiz_attempt WHERE quiz_id IS NOT NULL
GROUP BY quiz_id
QUALIFY attempts >= 0.0005 * total_attempts
