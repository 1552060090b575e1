WITH members AS (
    SELECT *, strftime(signup_date, '%Y-%m') AS signup_cohort, count(*) OVER (PARTITION BY signup_cohort) AS cohort_size FROM student
)
SELECT signup_cohort, date_diff('month', signup_date, attempt_date::DATE)::INT AS month_offset, cohort_size,
       count(DISTINCT student_id) AS active_students, round(1000 * active_students / cohort_size) / 10 AS retention_pct
FROM members JOIN quiz_attempt USING (student_id)
WHERE month_offset >= 0
GROUP BY signup_cohort, month_offset, cohort_size
