-- The rows of every archived extract and of the live table, and what their load does with them.
SELECT e.*, c.category_name AS category,
       CASE WHEN c.category_id IS NULL THEN 'skipped'
            WHEN length(title) <= 200 AND abs(price) <= 9999.99 AND coalesce(length(c.category_name), 0) <= 100
            THEN 'accepted' ELSE 'rejected' END AS status
FROM (SELECT DISTINCT false AS is_live, extracted_at, extracted_at::DATE AS load_date, course_id, title, category_id, price
      FROM course_snapshot
      UNION ALL
      SELECT true, NULL, greatest(DATE '2026-01-01', (SELECT max(extracted_at)::DATE FROM course_snapshot)),
             course_id, title, category_id, price
      FROM course) e
LEFT JOIN category c ON c.category_id = e.category_id
