WITH students AS (SELECT student_id FROM student_loads WHERE load_no = 2 AND status = 'accepted'),
instructors AS (SELECT instructor_id FROM instructor_loads WHERE load_no = 2 AND status = 'accepted'),
quizzes AS (SELECT quiz_id, module_id FROM quiz_loads WHERE load_no = 2 AND status = 'accepted'),
courses AS (SELECT course_id, DATE '2000-01-01' AS since FROM course_loads WHERE is_live AND status = 'accepted')
SELECT 'dim_student' AS table_name, count(*) AS row_count, NULL::DATE AS first_day, NULL::DATE AS last_day FROM students
UNION ALL SELECT 'dim_instructor', count(*), NULL, NULL FROM instructors
UNION ALL SELECT 'dim_quiz', count(*), NULL, NULL FROM quizzes
UNION ALL SELECT 'dim_date', count(*), min(full_date), max(full_date) FROM load_dim_date
UNION ALL SELECT 'dim_course', count(*), min(since), max(since) FROM courses
UNION ALL
SELECT 'fact_quiz_attempt', count(*), min(attempt_date)::DATE, max(attempt_date)::DATE
FROM quiz_attempt JOIN students USING (student_id) JOIN quizzes USING (quiz_id) JOIN course_module USING (module_id)
     JOIN courses USING (course_id) JOIN course USING (course_id) JOIN instructors USING (instructor_id)
WHERE attempt_date >= since AND score IS NOT NULL AND time_spent_seconds IS NOT NULL AND attempt_number IS NOT NULL
