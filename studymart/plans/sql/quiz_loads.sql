-- The rows offered to the earlier load (1) and to today's (2), and what each load does with them.
SELECT q.*, m.sequence,
       CASE WHEN m.module_id IS NULL THEN 'skipped'
            WHEN quiz_id IS NOT NULL AND max_score IS NOT NULL AND length(title) <= 200
                 AND count(*) OVER (PARTITION BY load_no, quiz_id) = 1
            THEN 'accepted' ELSE 'rejected' END AS status
FROM (SELECT 1 AS load_no, quiz_id, module_id, name AS title, max_score FROM prior_extract WHERE source_table = 'quiz'
      UNION ALL
      SELECT 2, quiz_id, module_id, title, max_score FROM quiz) q
LEFT JOIN course_module m ON m.module_id = q.module_id
