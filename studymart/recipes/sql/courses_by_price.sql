SELECT * FROM course ORDER BY category_id NULLS LAST, price DESC NULLS FIRST, course_id
