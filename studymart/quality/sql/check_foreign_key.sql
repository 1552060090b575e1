SELECT *, count(*) AS row_count
FROM (SELECT 'quiz_attempt' AS child_table, 'student_id' AS child_column, student_id AS missing_id
      FROM quiz_attempt ANTI JOIN student USING (student_id)
      UNION ALL SELECT 'quiz_attempt', 'quiz_id', quiz_id FROM quiz_attempt ANTI JOIN quiz USING (quiz_id)
      UNION ALL SELECT 'quiz', 'module_id', module_id FROM quiz ANTI JOIN course_module USING (module_id)
      UNION ALL SELECT 'course_module', 'course_id', course_id FROM course_module ANTI JOIN course USING (course_id)
      UNION ALL SELECT 'course', 'category_id', category_id FROM course ANTI JOIN category USING (category_id)
      UNION ALL SELECT 'course', 'instructor_id', instructor_id FROM course ANTI JOIN instructor USING (instructor_id)
      UNION ALL SELECT 'enrollment', 'student_id', student_id FROM enrollment ANTI JOIN student USING (student_id)
      UNION ALL SELECT 'enrollment', 'course_id', course_id FROM enrollment ANTI JOIN course USING (course_id)
      UNION ALL SELECT 'course_skill_tag', 'course_id', course_id FROM course_skill_tag ANTI JOIN course USING (course_id)
      UNION ALL SELECT 'course_skill_tag', 'skill_id', skill_id FROM course_skill_tag ANTI JOIN skill USING (skill_id))
WHERE missing_id IS NOT NULL
GROUP BY ALL
