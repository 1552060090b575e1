WITH steps AS (
    SELECT course_id, version_no, coalesce(effective_date - lag(end_date) OVER timeline, 0) AS days_after
    FROM dim_course WHERE end_date IS NULL OR end_date >= effective_date
    WINDOW timeline AS (PARTITION BY course_id ORDER BY effective_date)
    QUALIFY row_number() OVER timeline > 1
)
SELECT v.course_id, count(*) AS versions, count(*) FILTER (is_current) AS current_versions,
       count(*) FILTER (end_date < effective_date) AS empty_versions,
       count(*) FILTER (days_after > 1) AS gap_count, count(*) FILTER (days_after < 1) AS overlap_count,
       bool_and((v.title, v.category, v.price) IS NOT DISTINCT FROM (c.title, category_name, c.price))
           FILTER (is_current AND c.course_id IS NOT NULL) AS matches_source
FROM dim_course v
LEFT JOIN steps USING (course_id, version_no)
LEFT JOIN course c ON c.course_id = v.course_id
LEFT JOIN category USING (category_id)
GROUP BY v.course_id
