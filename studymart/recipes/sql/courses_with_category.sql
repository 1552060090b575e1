SELECT course_id, title, category_name FROM course JOIN category USING (category_id)
