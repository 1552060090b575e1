WITH days AS (
    SELECT *, day - (row_number() OVER (PARTITION BY student_id ORDER BY day))::INT AS run
    FROM (SELECT DISTINCT student_id, attempt_date::DATE AS day FROM quiz_attempt WHERE student_id IS NOT NULL AND day IS NOT NULL)
), runs AS (
    SELECT student_id, count(*) AS days, min(day) AS first_day,
           min(day) - lag(max(day)) OVER (PARTITION BY student_id ORDER BY run) - 1 AS pause
    FROM days GROUP BY student_id, run
)
SELECT student_id, sum(days)::BIGINT AS active_days, count(*) AS streaks, max(days) AS longest_streak,
       first(first_day ORDER BY days DESC, first_day) AS longest_start, max(pause) AS longest_break
FROM runs GROUP BY student_id
