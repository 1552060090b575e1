-- The rows offered to the earlier load (1) and to today's (2), and what each load does with them.
SELECT *,
       CASE WHEN instructor_id IS NOT NULL AND length(name) <= 100
                 AND count(*) OVER (PARTITION BY load_no, instructor_id) = 1
            THEN 'accepted' ELSE 'rejected' END AS status
FROM (SELECT 1 AS load_no, instructor_id, name FROM prior_extract WHERE source_table = 'instructor'
      UNION ALL
      SELECT 2, instructor_id, name FROM instructor)
