WITH tries AS (SELECT attempt_number, count(*) AS n FROM loaded_attempts GROUP BY ALL)
SELECT attempt_number, n AS attempts_at_this_number,
       round(1000 * n / (SELECT arg_min(n, attempt_number) FROM tries)) / 10 AS pct_of_first_attempts
FROM tries
