SELECT f.category AS category_then, v.category AS category_now,
       count(DISTINCT f.course_id) AS courses, count(*) AS attempts, sum(pass_flag)::BIGINT AS passed
FROM loaded_attempts f JOIN dim_course v ON v.course_id = f.course_id AND v.is_current
GROUP BY ALL
