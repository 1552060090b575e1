WITH days AS (
    SELECT full_date,
           count(*) FILTER (attempt_day = full_date) AS attempts,
           count(DISTINCT student_id) FILTER (attempt_day = full_date) AS students,
           count(student_id) AS attempts_7d, count(DISTINCT student_id) AS students_7d,
           round(1000 * sum(pass_flag) / count(*)) / 10 AS pass_rate_7d_pct
    FROM load_dim_date
    LEFT JOIN (SELECT attempt_day, student_id, pass_flag, attempt_day + unnest(range(7))::INT AS full_date
               FROM loaded_attempts) USING (full_date)
    GROUP BY full_date
)
SELECT *, (sum(attempts) OVER (ORDER BY full_date))::BIGINT AS attempts_to_date FROM days
