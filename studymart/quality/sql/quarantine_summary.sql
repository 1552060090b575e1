SELECT *, count(*) AS row_count
FROM (SELECT 'fact_quiz_attempt' AS table_name, outcome AS reason
      FROM attempt_outcomes WHERE outcome != 'loaded' AND NOT starts_with(outcome, 'no_')
      UNION ALL
      SELECT 'dim_student',
             CASE WHEN name IS NULL THEN 'null_name' WHEN length(name) > 100 THEN 'oversized_name' ELSE 'null_signup_cohort' END
      FROM student_loads WHERE load_no = 2 AND status = 'rejected'
      UNION ALL
      SELECT 'dim_instructor', if(name IS NULL, 'null_name', 'oversized_name')
      FROM instructor_loads WHERE load_no = 2 AND status = 'rejected'
      UNION ALL
      SELECT 'dim_quiz',
             CASE WHEN title IS NULL THEN 'null_quiz_title' WHEN length(title) > 200 THEN 'oversized_quiz_title'
                  ELSE 'null_max_score' END
      FROM quiz_loads WHERE load_no = 2 AND status = 'rejected'
      UNION ALL
      SELECT 'dim_course',
             CASE WHEN title IS NULL THEN 'null_title' WHEN length(title) > 200 THEN 'oversized_title'
                  WHEN length(category) > 100 THEN 'oversized_category' WHEN price IS NULL THEN 'null_price'
                  ELSE 'oversized_price' END
      FROM course_loads WHERE is_live AND status = 'rejected')
GROUP BY ALL
