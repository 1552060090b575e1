-- Each student's distinct courses, with the one they moved on to.
SELECT course_id, lead(course_id) OVER (PARTITION BY student_id ORDER BY min(enroll_date), course_id) AS next_id
FROM enrollment WHERE student_id IS NOT NULL AND course_id IS NOT NULL AND enroll_date IS NOT NULL
GROUP BY student_id, course_id
