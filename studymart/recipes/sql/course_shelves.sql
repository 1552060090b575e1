SELECT course_id, ifnull(category_name, 'UNCATEGORIZED') AS shelf FROM course LEFT JOIN category USING (category_id)
