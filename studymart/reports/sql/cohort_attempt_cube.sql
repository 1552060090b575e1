SELECT grouping(signup_cohort, category, attempt_number)::INT AS total_mask, signup_cohort, category, attempt_number,
       count(*) AS attempts, count(DISTINCT student_id) AS students, sum(pass_flag)::BIGINT AS passed,
       round(10 * sum(score) / count(*)) / 10 AS avg_score
FROM loaded_attempts
GROUP BY CUBE (signup_cohort, category, attempt_number)
