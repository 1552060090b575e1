SELECT *, count(*) AS row_count
FROM (SELECT 'student' AS table_name,
             concat_ws(',', if(name IS NULL, 'name', NULL), if(signup_date IS NULL, 'signup_date', NULL)) AS missing_columns
      FROM student
      UNION ALL
      SELECT 'instructor', if(name IS NULL, 'name', '') FROM instructor
      UNION ALL
      SELECT 'course', concat_ws(',', if(title IS NULL, 'title', NULL), if(instructor_id IS NULL, 'instructor_id', NULL),
                                 if(price IS NULL, 'price', NULL))
      FROM course
      UNION ALL
      SELECT 'quiz', concat_ws(',', if(title IS NULL, 'title', NULL), if(max_score IS NULL, 'max_score', NULL)) FROM quiz
      UNION ALL
      SELECT 'quiz_attempt', concat_ws(',', if(student_id IS NULL, 'student_id', NULL), if(quiz_id IS NULL, 'quiz_id', NULL),
                                       if(attempt_date IS NULL, 'attempt_date', NULL), if(score IS NULL, 'score', NULL),
                                       if(time_spent_seconds IS NULL, 'time_spent_seconds', NULL),
                                       if(attempt_number IS NULL, 'attempt_number', NULL))
      FROM quiz_attempt)
WHERE missing_columns != ''
GROUP BY ALL
