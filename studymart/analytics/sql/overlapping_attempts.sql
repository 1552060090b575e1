WITH spans AS (
    SELECT DISTINCT student_id, quiz_id, attempt_date AS starts, attempt_date + to_seconds(time_spent_seconds) AS ends
    FROM quiz_attempt WHERE time_spent_seconds > 0
)
SELECT student_id, count(*) // 2 AS overlapping_pairs, count(DISTINCT (a.quiz_id, a.starts, a.ends)) AS attempts_involved,
       min(greatest(a.starts, b.starts)) AS first_overlap_at
FROM spans a JOIN spans b USING (student_id)
WHERE a.quiz_id != b.quiz_id AND a.starts < b.ends AND b.starts < a.ends
GROUP BY student_id
