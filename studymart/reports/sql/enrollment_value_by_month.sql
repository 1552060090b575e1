SELECT strftime(enroll_date, '%Y-%m') AS enroll_month, v.category, count(*) AS enrollments,
       sum(v.price)::DECIMAL(20, 2) AS value_then, sum(latest.price)::DECIMAL(20, 2) AS value_now
FROM enrollment e
JOIN dim_course v ON v.course_id = e.course_id AND enroll_date BETWEEN v.effective_date AND coalesce(v.end_date, 'infinity')
JOIN dim_course latest ON latest.course_id = e.course_id AND latest.is_current
GROUP BY ALL
