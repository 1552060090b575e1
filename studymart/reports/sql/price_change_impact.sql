WITH changes AS (
    SELECT course_id, effective_date AS change_date,
           lag(price) OVER (PARTITION BY course_id ORDER BY effective_date) AS old_price, price AS new_price
    FROM dim_course WHERE end_date IS NULL OR end_date >= effective_date
    QUALIFY old_price != new_price
)
SELECT course_id, change_date, old_price, new_price,
       count(*) FILTER (change_date - enroll_date BETWEEN 1 AND 30) AS enrollments_before,
       count(*) FILTER (enroll_date - change_date BETWEEN 0 AND 29) AS enrollments_after
FROM changes LEFT JOIN enrollment USING (course_id)
GROUP BY ALL
