SELECT *, arg_min(enrollments, enroll_month) OVER () AS first_month
FROM (SELECT strftime(enroll_date, '%Y-%m') AS enroll_month, count(*) AS enrollments
      FROM enrollment WHERE enroll_date IS NOT NULL GROUP BY enroll_month)
