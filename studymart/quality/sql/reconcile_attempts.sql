SELECT outcome, count(recorded_at) AS attempts, coalesce(sum(score), 0)::BIGINT AS score_sum
FROM (SELECT unnest(['no_date', 'no_quiz', 'no_module', 'no_course', 'no_version', 'null_measure',
                     'student_not_loaded', 'quiz_not_loaded', 'instructor_not_loaded', 'loaded']) AS outcome)
LEFT JOIN attempt_outcomes USING (outcome)
GROUP BY outcome
