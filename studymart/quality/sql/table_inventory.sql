SELECT 'student' AS table_name, count(*) AS row_count FROM student
UNION ALL SELECT 'instructor', count(*) FROM instructor
UNION ALL SELECT 'category', count(*) FROM category
UNION ALL SELECT 'course', count(*) FROM course
UNION ALL SELECT 'course_module', count(*) FROM course_module
UNION ALL SELECT 'quiz', count(*) FROM quiz
UNION ALL SELECT 'quiz_attempt', count(*) FROM quiz_attempt
UNION ALL SELECT 'enrollment', count(*) FROM enrollment
UNION ALL SELECT 'skill', count(*) FROM skill
UNION ALL SELECT 'course_skill_tag', count(*) FROM course_skill_tag
UNION ALL SELECT 'course_snapshot', count(*) FROM course_snapshot
UNION ALL SELECT 'prior_extract', count(*) FROM prior_extract
