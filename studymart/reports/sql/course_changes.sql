SELECT *, (old_title != new_title OR old_category != new_category OR old_price != new_price) IS NOT TRUE AS null_only
FROM (SELECT course_id, extracted_at,
             lag(title) OVER timeline AS old_title, title AS new_title,
             lag(category_name) OVER timeline AS old_category, category_name AS new_category,
             lag(price) OVER timeline AS old_price, price AS new_price
      FROM (SELECT DISTINCT * FROM course_snapshot) JOIN category USING (category_id)
      WINDOW timeline AS (PARTITION BY course_id ORDER BY extracted_at)
      QUALIFY row_number() OVER timeline > 1)
WHERE old_title IS DISTINCT FROM new_title OR old_category IS DISTINCT FROM new_category OR old_price IS DISTINCT FROM new_price
