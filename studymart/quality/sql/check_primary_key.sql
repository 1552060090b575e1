SELECT table_name, key[1] AS key_1, key[2] AS key_2, key[3] AS key_3, count(*) AS row_count,
       CASE WHEN list_count(key) < len(key) THEN 'null_key' ELSE 'duplicate' END AS problem
FROM (SELECT 'quiz_attempt' AS table_name, [student_id, quiz_id, attempt_number] AS key FROM quiz_attempt
      UNION ALL SELECT 'enrollment', [student_id, course_id] FROM enrollment
      UNION ALL SELECT 'course_skill_tag', [course_id, skill_id] FROM course_skill_tag)
GROUP BY table_name, key
HAVING row_count > 1 OR problem = 'null_key'
