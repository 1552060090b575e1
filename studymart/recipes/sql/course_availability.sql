SELECT * REPLACE (if(on_sale, price, NULL) AS price)
FROM (SELECT *, course_id IN (SELECT course_id FROM course) AS on_sale FROM last_archived_courses)
