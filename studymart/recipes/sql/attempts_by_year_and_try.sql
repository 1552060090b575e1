SELECT ifnull(y::TEXT, 'ALL YEARS') AS year, ifnull(n::TEXT, 'ALL TRIES') AS attempt_number,
       grouping(y, n)::INT AS total_mask, count(*) AS attempts
FROM (SELECT year(attempt_date) AS y, attempt_number AS n FROM quiz_attempt)
GROUP BY CUBE (y, n)
