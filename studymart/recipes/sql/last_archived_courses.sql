-- Each course as its latest archived extract showed it.
SELECT DISTINCT ON (course_id) * EXCLUDE (extracted_at) FROM course_snapshot ORDER BY course_id, extracted_at DESC
