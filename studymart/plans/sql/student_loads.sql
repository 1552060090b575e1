-- The rows offered to the earlier load (1) and to today's (2), and what each load does with them.
SELECT *,
       CASE WHEN student_id IS NOT NULL AND signup_date IS NOT NULL AND length(name) <= 100
                 AND count(*) OVER (PARTITION BY load_no, student_id) = 1
            THEN 'accepted' ELSE 'rejected' END AS status
FROM (SELECT 1 AS load_no, student_id, name, signup_date FROM prior_extract WHERE source_table = 'student'
      UNION ALL
      SELECT 2, student_id, name, signup_date FROM student)
