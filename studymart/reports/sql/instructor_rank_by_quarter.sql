WITH ranked AS (
    SELECT year, quarter, instructor_id AS instructor_key, count(*) AS attempts,
           round(10 * sum(score) / count(*)) / 10 AS avg_score,
           rank() OVER (PARTITION BY year, quarter ORDER BY sum(score) / count(*) DESC) AS score_rank
    FROM loaded_attempts JOIN load_dim_date ON full_date = attempt_day
    GROUP BY year, quarter, instructor_id
)
SELECT r.*, p.score_rank AS previous_rank
FROM ranked r
LEFT JOIN ranked p ON p.instructor_key = r.instructor_key AND 4 * p.year + p.quarter + 1 = 4 * r.year + r.quarter
