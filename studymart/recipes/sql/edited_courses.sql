SELECT course_id, a.title AS old_title, a.price AS old_price, c.title AS new_title, c.price AS new_price
FROM last_archived_courses a JOIN course c USING (course_id)
WHERE a.title != c.title OR a.price != c.price
