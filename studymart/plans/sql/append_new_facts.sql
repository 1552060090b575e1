WITH months AS (
    SELECT CASE WHEN recorded_at < DATE '2025-10-01' THEN 1 ELSE 2 END AS batch_no, strftime(attempt_day, '%Y-%m') AS attempt_month,
           count(*) AS facts, sum(pass_flag)::BIGINT AS passed, sum(score)::BIGINT AS score_sum
    FROM loaded_attempts GROUP BY ALL
)
SELECT *, (sum(facts) OVER (ORDER BY batch_no) - sum(facts) OVER (PARTITION BY batch_no) + 1)::BIGINT AS batch_first_key,
       (sum(facts) OVER (ORDER BY batch_no))::BIGINT AS batch_last_key
FROM months
