WITH RECURSIVE links AS (
    SELECT course_a, course_b FROM shared_audiences WHERE shared >= 3 AND 10 * shared >= students_a + students_b - shared
), reachable AS (
    SELECT course_id, course_id AS kin FROM courses_taken
    UNION
    SELECT course_id, course_b FROM reachable JOIN links ON course_a = kin
)
SELECT course_id, min(kin) AS family_id, count(*) AS family_size FROM reachable GROUP BY course_id
