SELECT course_id, c.title, a.category_id, a.instructor_id, c.price FROM last_archived_courses a JOIN course c USING (course_id)
UNION ALL SELECT * FROM last_archived_courses ANTI JOIN course USING (course_id)
UNION ALL SELECT * FROM course ANTI JOIN last_archived_courses USING (course_id)
