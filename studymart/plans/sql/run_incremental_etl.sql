-- The outcome of a full load, starting from the facts that the earlier dimensions could take.
SELECT * REPLACE (
    CASE WHEN table_name != 'fact_quiz_attempt' THEN rows_before
         ELSE (SELECT count(*) FROM loaded_attempts
               WHERE recorded_at < DATE '2025-10-01'
                 AND course_id IN (SELECT course_id FROM archived_dim_course)
                 AND student_id IN (SELECT student_id FROM student_loads WHERE load_no = 1 AND status = 'accepted')
                 AND quiz_id IN (SELECT quiz_id FROM quiz_loads WHERE load_no = 1 AND status = 'accepted')
                 AND instructor_id IN (SELECT instructor_id FROM instructor_loads
                                       WHERE load_no = 1 AND status = 'accepted'))
    END AS rows_before)
FROM run_full_etl
