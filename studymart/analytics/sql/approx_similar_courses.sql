SELECT * EXCLUDE (shared), shared / (students_a + students_b - shared) AS similarity
FROM shared_audiences WHERE course_a < course_b AND 5 * shared >= students_a + students_b - shared
