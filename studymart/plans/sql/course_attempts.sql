-- The source attempts that reach a course id, with the course's category and instructor if it exists today.
SELECT a.*, m.course_id, m.sequence, c.category_id, c.instructor_id
FROM quiz_attempt a JOIN quiz USING (quiz_id) JOIN course_module m USING (module_id)
LEFT JOIN course c ON c.course_id = m.course_id
WHERE m.course_id IS NOT NULL
