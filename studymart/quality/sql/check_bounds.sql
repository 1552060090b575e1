SELECT table_name, column_name, row_id, size::DECIMAL(12, 2) AS observed, bound::DECIMAL(12, 2) AS allowed
FROM (SELECT 'student' AS table_name, 'name' AS column_name, student_id AS row_id, length(name) AS size, 100 AS bound FROM student
      UNION ALL SELECT 'instructor', 'name', instructor_id, length(name), 100 FROM instructor
      UNION ALL SELECT 'category', 'category_name', category_id, length(category_name), 100 FROM category
      UNION ALL SELECT 'course', 'title', course_id, length(title), 200 FROM course
      UNION ALL SELECT 'course', 'price', course_id, abs(price), 9999.99 FROM course
      UNION ALL SELECT 'quiz', 'title', quiz_id, length(title), 200 FROM quiz)
WHERE size > bound
