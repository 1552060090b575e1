WITH held AS (
    SELECT 'dim_student' AS table_name, student_id FROM load_dim_student
    UNION ALL
    SELECT 'fact_quiz_attempt', student_id FROM loaded_attempts
    UNION ALL
    SELECT 'rejected_attempts', student_id FROM attempt_outcomes
    WHERE outcome IN ('null_measure', 'student_not_loaded', 'quiz_not_loaded', 'instructor_not_loaded')
), judged AS (
    SELECT *, student_id IS NULL OR student_id IN (SELECT student_id FROM student) AS stays FROM held
)
SELECT table_name, count(stays) AS rows_before, count(*) FILTER (stays) AS rows_after,
       count(DISTINCT student_id) FILTER (NOT stays) AS students_erased,
       count(DISTINCT student_id) FILTER (stays) AS students_after
FROM (VALUES ('dim_student'), ('fact_quiz_attempt'), ('rejected_attempts')) reported(table_name)
LEFT JOIN judged USING (table_name)
GROUP BY table_name
