-- Every ordered pair of courses with a student in common.
SELECT a.course_id AS course_a, b.course_id AS course_b, a.audience AS students_a, b.audience AS students_b, count(*) AS shared
FROM courses_taken a JOIN courses_taken b USING (student_id)
WHERE a.course_id != b.course_id
GROUP BY ALL
