SELECT title AS course_title, (SELECT count(*) FROM enrollment WHERE enrollment.course_id = course.course_id) AS total_enrollments
FROM course
