WITH credited AS (
    SELECT a.instructor_id AS today, coalesce(s.instructor_id, a.instructor_id) AS former
    FROM course_attempts a
    ASOF LEFT JOIN (SELECT DISTINCT * FROM course_snapshot WHERE instructor_id IS NOT NULL) s
        ON s.course_id = a.course_id AND a.attempt_date >= s.extracted_at
    WHERE a.attempt_date IS NOT NULL AND a.instructor_id IS NOT NULL
)
SELECT instructor_id,
       count(*) FILTER (former = instructor_id) AS attempts_then, count(*) FILTER (today = instructor_id) AS attempts_today,
       count(*) FILTER (former != instructor_id) AS gained, count(*) FILTER (today != instructor_id) AS lost
FROM (SELECT *, unnest(list_distinct([today, former])) AS instructor_id FROM credited)
GROUP BY instructor_id
