SELECT c.course_id, c.price, v.course_id IS NULL AS is_new, v.price AS archived_price
FROM course c LEFT JOIN archived_dim_course v ON v.course_id = c.course_id AND v.is_current
