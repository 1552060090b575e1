WITH totals AS (
    SELECT category, quarter(attempt_day) AS quarter,
           count(*) AS attempts, round(10 * sum(score) / count(*)) / 10 AS avg_score
    FROM loaded_attempts GROUP BY CUBE (category, quarter)
)
SELECT coalesce(category, 'ALL CATEGORIES') AS category, coalesce(quarter::TEXT, 'ALL QUARTERS') AS quarter,
       attempts, avg_score
FROM totals
