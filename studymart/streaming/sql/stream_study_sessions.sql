WITH marked AS (
    SELECT *, attempt_date > lag(attempt_date) OVER (PARTITION BY student_id ORDER BY attempt_date) + INTERVAL 30 MINUTE AS resumes
    FROM quiz_attempt WHERE student_id IS NOT NULL AND attempt_date IS NOT NULL
)
SELECT student_id, min(attempt_date) AS session_start, max(attempt_date) AS last_attempt_at,
       count(*) AS attempts, count(DISTINCT quiz_id) AS quizzes, count(*) FILTER (score >= 60) AS passed
FROM (SELECT *, count(*) FILTER (resumes) OVER (PARTITION BY student_id ORDER BY attempt_date) AS session_no FROM marked)
GROUP BY student_id, session_no
