SELECT course_id, title AS course_title, price AS list_price FROM course
