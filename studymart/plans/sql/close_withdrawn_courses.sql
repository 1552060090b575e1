-- Without the generated key.
SELECT course_id, version_no, title, category, price, effective_date,
       CASE WHEN closing THEN greatest(DATE '2026-01-01', (SELECT max(extracted_at)::DATE FROM course_snapshot)) - 1
            ELSE end_date END AS end_date,
       is_current AND NOT closing AS is_current
FROM (SELECT *, is_current AND course_id NOT IN (SELECT course_id FROM course) AS closing FROM dim_course)
