SELECT strftime(enroll_date, '%Y-%m') AS enroll_month, count(*) AS enrollments, avg(count(*)) OVER () AS monthly_mean
FROM enrollment WHERE enroll_date IS NOT NULL GROUP BY enroll_month
