SELECT course_id, title, NULL::TEXT AS category, price::DECIMAL(6, 2) AS price,
       extracted_at::DATE AS effective_date, NULL::DATE AS end_date, true AS is_current
FROM course_snapshot WHERE length(title) <= 200 AND abs(price) <= 9999.99
