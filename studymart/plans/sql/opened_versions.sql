-- Walk through each course's loads one at a time, carrying its open version along.
WITH RECURSIVE offered AS (
    SELECT course_id, {'title': title, 'category': category, 'price': price, 'since': load_date, 'is_live': is_live} AS offer,
           row_number() OVER (PARTITION BY course_id ORDER BY is_live, extracted_at) AS step
    FROM course_loads WHERE status = 'accepted'
), walk AS (
    SELECT course_id, step, offer AS held, true AS opened FROM offered WHERE step = 1
    UNION ALL
    SELECT course_id, step, CASE WHEN differs THEN offer ELSE held END, differs
    FROM (SELECT o.*, held,
                 (offer.title != held.title OR offer.category != held.category OR offer.price != held.price) IS TRUE AS differs
          FROM walk w JOIN offered o ON o.course_id = w.course_id AND o.step = w.step + 1)
)
SELECT course_id, (row_number() OVER (PARTITION BY course_id ORDER BY step))::INT AS version_no,
       held.title AS title, held.category AS category, held.price::DECIMAL(6, 2) AS price,
       CASE WHEN step = 1 THEN DATE '2000-01-01' ELSE held.since END AS effective_date, held.is_live AS is_live
FROM walk WHERE opened
