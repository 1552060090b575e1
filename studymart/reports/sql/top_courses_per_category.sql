SELECT category, (row_number() OVER (PARTITION BY category ORDER BY students DESC, attempts DESC, course_id))::INT AS place,
       course_id, students, attempts,
       round(1000 * attempts / sum(attempts) OVER (PARTITION BY category)) / 10 AS share_of_category_pct
FROM (SELECT category, course_id, count(DISTINCT student_id) AS students, count(*) AS attempts FROM loaded_attempts GROUP BY ALL)
QUALIFY place <= 5
