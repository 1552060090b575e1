WITH offered AS (
    SELECT 'dim_student' AS table_name, load_no, status, student_id AS id, [name, strftime(signup_date, '%Y-%m')] AS content
    FROM student_loads
    UNION ALL
    SELECT 'dim_instructor', load_no, status, instructor_id, [name] FROM instructor_loads
    UNION ALL
    SELECT 'dim_quiz', load_no, status, quiz_id, [title, sequence::TEXT, max_score::TEXT] FROM quiz_loads
), parts (table_name, earlier, later, updated, skipped, rejected) AS (
    SELECT unnest(['dim_student', 'dim_instructor', 'dim_quiz', 'dim_course', 'fact_quiz_attempt']), 0, 0, 0, 0, 0
    UNION ALL
    SELECT table_name, min(load_no) = 1, 1, count(DISTINCT content) > 1, 0, 0
    FROM offered WHERE status = 'accepted' GROUP BY table_name, id
    UNION ALL
    SELECT table_name, 0, 0, 0, status = 'skipped', status = 'rejected' FROM offered WHERE load_no = 2
    UNION ALL
    SELECT 'dim_date', coalesce(max(attempt_date)::DATE - min(attempt_date)::DATE + 1, 0),
           (SELECT count(*) FROM load_dim_date), 0, 0, 0
    FROM quiz_attempt WHERE recorded_at < DATE '2025-10-01'
    UNION ALL
    SELECT 'dim_course', NOT is_live, 1, is_live AND version_no > 1, 0, 0 FROM opened_versions
    UNION ALL
    SELECT 'dim_course', 0, 0, 0, status = 'skipped', status = 'rejected' FROM course_loads WHERE is_live
    UNION ALL
    SELECT 'fact_quiz_attempt', 0, outcome = 'loaded', 0, starts_with(outcome, 'no_'),
           outcome != 'loaded' AND NOT starts_with(outcome, 'no_')
    FROM attempt_outcomes
)
SELECT table_name, sum(earlier)::BIGINT AS rows_before, sum(later)::BIGINT AS rows_after, sum(updated)::BIGINT AS rows_updated,
       sum(skipped)::BIGINT AS rows_skipped, sum(rejected)::BIGINT AS rows_rejected
FROM parts GROUP BY table_name
