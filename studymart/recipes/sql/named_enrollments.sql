SELECT enrollment_id, enroll_date, name AS student_name, title AS course_title
FROM enrollment JOIN student USING (student_id) JOIN course USING (course_id)
