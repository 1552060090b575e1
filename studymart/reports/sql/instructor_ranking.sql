WITH named AS (SELECT instructor_name, count(*) AS n, sum(score) AS points FROM loaded_attempts GROUP BY ALL)
SELECT instructor_name, n AS total_attempts, round(10 * points / n) / 10 AS avg_score,
       1 + (SELECT count(*) FROM named other WHERE other.points * own.n > own.points * other.n) AS score_rank
FROM named own
