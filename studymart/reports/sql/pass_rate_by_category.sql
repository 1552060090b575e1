WITH counted AS (
    SELECT category, count(*) AS total_attempts, sum(pass_flag)::BIGINT AS passed_attempts FROM loaded_attempts GROUP BY category
    UNION ALL
    SELECT NULL, count(*), sum(pass_flag)::BIGINT FROM loaded_attempts
)
SELECT * REPLACE (ifnull(category, 'ALL CATEGORIES') AS category),
       round(1000 * passed_attempts / total_attempts) / 10 AS pass_rate_pct
FROM counted
