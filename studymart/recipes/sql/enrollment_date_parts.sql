SELECT enrollment_id, day(enroll_date)::INT AS day, month(enroll_date)::INT AS month,
       quarter(enroll_date)::INT AS quarter, year(enroll_date)::INT AS year
FROM enrollment
