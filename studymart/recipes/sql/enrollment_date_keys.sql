SELECT enrollment_id, strftime(enroll_date, '%Y%m%d')::INT AS date_key FROM enrollment
