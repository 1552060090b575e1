SELECT course_a AS course_id, (row_number() OVER (PARTITION BY course_a ORDER BY shared DESC, course_b))::INT AS place,
       course_b AS other_course_id, shared AS shared_students,
       shared * (SELECT count(DISTINCT student_id) FROM courses_taken) / (students_a * students_b) AS lift
FROM shared_audiences WHERE shared >= 2
QUALIFY place <= 5
