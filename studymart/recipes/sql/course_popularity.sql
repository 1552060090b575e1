SELECT course_id, count(*) AS enrollments, rank() OVER (ORDER BY count(*) DESC) AS popularity_rank
FROM enrollment WHERE course_id IS NOT NULL GROUP BY course_id
