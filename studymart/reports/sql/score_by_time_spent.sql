WITH bands AS (
    SELECT CASE WHEN time_spent_seconds < 300 THEN '1. Under 5 min'
                WHEN time_spent_seconds < 600 THEN '2. 5-10 min'
                ELSE '3. Over 10 min' END AS time_bucket,
           count(*) AS attempts, 10 * sum(score) / count(*) AS tenths
    FROM loaded_attempts GROUP BY time_bucket
)
SELECT time_bucket, attempts, round(tenths) / 10 AS avg_score_in_bucket,
       round(round(avg(tenths) OVER (), 9)) / 10 AS avg_score_overall
FROM bands
