SELECT strftime(attempt_date, '%Y-%m') AS attempt_month,
       count(*) FILTER (recorded_at < closes) AS attempts_at_close,
       count(*) FILTER (recorded_at < closes + INTERVAL 7 DAY) AS attempts_after_week,
       count(*) AS attempts_final,
       round(1000 * count(*) FILTER (recorded_at < closes AND score >= 60) / nullif(attempts_at_close, 0)) / 10
           AS pass_rate_at_close_pct,
       round(1000 * count(*) FILTER (score >= 60) / count(*)) / 10 AS pass_rate_final_pct
FROM (SELECT *, date_trunc('month', attempt_date) + INTERVAL 1 MONTH AS closes FROM quiz_attempt)
WHERE attempt_date IS NOT NULL AND score IS NOT NULL
GROUP BY attempt_month
