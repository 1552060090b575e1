SELECT strftime(d, '%Y%m%d')::INT AS date_key, d::DATE AS full_date,
       day(d)::INT AS day, month(d)::INT AS month, quarter(d)::INT AS quarter, year(d)::INT AS year
FROM (SELECT unnest(generate_series(min(attempt_date)::DATE, max(attempt_date)::DATE, INTERVAL 1 DAY)) AS d
      FROM quiz_attempt)
