SELECT course_id, attempt_date::DATE AS attempt_day, count(*) AS attempts, count(*) FILTER (score >= 60) AS passed,
       sum(score)::BIGINT AS score_sum, max(score) AS best_score, min(batch_no) AS first_batch, max(batch_no) AS last_batch
FROM (SELECT *, CASE WHEN recorded_at < DATE '2025-10-01' THEN 1 ELSE 2 END AS batch_no FROM course_attempts)
WHERE attempt_date IS NOT NULL AND score IS NOT NULL
GROUP BY ALL
