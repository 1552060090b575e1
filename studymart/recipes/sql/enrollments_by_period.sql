SELECT ifnull(y::TEXT, 'ALL YEARS') AS year, ifnull(q::TEXT, 'ALL QUARTERS') AS quarter,
       grouping(y, q)::INT AS total_mask, count(*) AS enrollments
FROM (SELECT year(enroll_date) AS y, quarter(enroll_date) AS q FROM enrollment)
GROUP BY ROLLUP (y, q)
