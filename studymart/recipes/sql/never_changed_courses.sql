SELECT course_id, title, category, price FROM dim_course QUALIFY count(*) OVER (PARTITION BY course_id) = 1
