-- The distinct pairs of student and course, with the course's number of students.
SELECT *, count(*) OVER (PARTITION BY course_id) AS audience
FROM (SELECT DISTINCT student_id, course_id FROM enrollment WHERE student_id IS NOT NULL AND course_id IS NOT NULL)
