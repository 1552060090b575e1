SELECT CASE WHEN month IS NOT NULL THEN 'month' WHEN quarter IS NOT NULL THEN 'quarter'
            WHEN year IS NOT NULL THEN 'year' ELSE 'all' END AS grain,
       year, quarter, month, count(*) AS attempts, count(DISTINCT student_id) AS students,
       round(1000 * sum(pass_flag) / count(*)) / 10 AS pass_rate_pct, round(10 * sum(score) / count(*)) / 10 AS avg_score
FROM loaded_attempts JOIN load_dim_date ON full_date = attempt_day
GROUP BY ROLLUP (year, quarter, month)
