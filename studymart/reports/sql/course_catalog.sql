SELECT course_id, title AS course_title, category_name, name AS instructor_name, price
FROM course JOIN category USING (category_id) JOIN instructor USING (instructor_id)
