SELECT student_id, quiz_id, module_id, course_id, instructor_id, score
FROM quiz_attempt JOIN quiz USING (quiz_id) JOIN course_module USING (module_id) JOIN course USING (course_id)
