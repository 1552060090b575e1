-- The course history before the live table is loaded, without its generated keys.
SELECT * EXCLUDE (is_live),
       lead(effective_date) OVER timeline - 1 AS end_date,
       lead(effective_date) OVER timeline IS NULL AS is_current
FROM opened_versions WHERE NOT is_live
WINDOW timeline AS (PARTITION BY course_id ORDER BY version_no)
