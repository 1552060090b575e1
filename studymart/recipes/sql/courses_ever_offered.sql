SELECT * FROM course
UNION ALL SELECT * FROM last_archived_courses WHERE course_id NOT IN (SELECT course_id FROM course)
