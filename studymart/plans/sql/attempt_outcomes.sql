-- Every attempt with what it resolves to, and whether it loads or why not.
SELECT a.*, a.attempt_date::DATE AS attempt_day, q.max_score, c.instructor_id,
       v.course_id, v.version_no, v.title, v.category, s.name AS student_name, s.signup_cohort, i.name AS instructor_name,
       CASE WHEN a.attempt_date IS NULL THEN 'no_date'
            WHEN q.quiz_id IS NULL THEN 'no_quiz'
            WHEN m.module_id IS NULL THEN 'no_module'
            WHEN c.course_id IS NULL THEN 'no_course'
            WHEN v.course_id IS NULL THEN 'no_version'
            WHEN a.score IS NULL OR a.time_spent_seconds IS NULL OR a.attempt_number IS NULL OR q.max_score IS NULL
                THEN 'null_measure'
            WHEN s.student_id IS NULL THEN 'student_not_loaded'
            WHEN z.quiz_id IS NULL THEN 'quiz_not_loaded'
            WHEN i.instructor_id IS NULL THEN 'instructor_not_loaded'
            ELSE 'loaded' END AS outcome
FROM quiz_attempt a
LEFT JOIN quiz q ON q.quiz_id = a.quiz_id
LEFT JOIN course_module m ON m.module_id = q.module_id
LEFT JOIN course c ON c.course_id = m.course_id
LEFT JOIN dim_course v
       ON v.course_id = c.course_id AND a.attempt_date::DATE BETWEEN v.effective_date AND coalesce(v.end_date, 'infinity')
LEFT JOIN load_dim_student s ON s.student_id = a.student_id
LEFT JOIN load_dim_quiz z ON z.quiz_id = a.quiz_id
LEFT JOIN load_dim_instructor i ON i.instructor_id = c.instructor_id
