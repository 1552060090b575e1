SELECT course_id, version_no, price FROM dim_course
WHERE DATE '2025-10-01' BETWEEN effective_date AND coalesce(end_date, 'infinity')
