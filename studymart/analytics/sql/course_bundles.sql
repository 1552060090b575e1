-- A student's frequent sets are extended by one higher course id at a time.
WITH RECURSIVE held AS (
    SELECT student_id, [course_id] AS courses, audience AS largest FROM courses_taken WHERE audience >= 20
    UNION ALL
    SELECT student_id, list_append(courses, course_id), greatest(largest, audience)
    FROM held JOIN courses_taken USING (student_id)
    WHERE course_id > courses[-1] AND len(courses) < 4
    QUALIFY count(*) OVER (PARTITION BY courses, course_id) >= 20
)
SELECT courses[1] AS course_1, courses[2] AS course_2, courses[3] AS course_3, courses[4] AS course_4,
       len(courses)::INT AS bundle_size, count(*) AS students, count(*) / largest AS all_confidence
FROM held WHERE len(courses) > 1
GROUP BY courses, largest
