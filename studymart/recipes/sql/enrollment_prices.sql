SELECT enrollment_id, course_id, enroll_date, version_no, price
FROM enrollment JOIN dim_course USING (course_id)
WHERE enroll_date BETWEEN effective_date AND coalesce(end_date, 'infinity')
