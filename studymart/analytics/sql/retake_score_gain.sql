SELECT quiz_id, count(*) AS retakes, count(*) FILTER (b.score > a.score) AS improved,
       count(*) FILTER (a.score < 60 AND b.score >= 60) AS rescued,
       round(10 * sum(b.score::BIGINT - a.score) / count(*))::BIGINT / 10 AS avg_gain
FROM numbered_tries a JOIN numbered_tries b USING (student_id, quiz_id)
WHERE b.attempt_number = a.attempt_number::BIGINT + 1
GROUP BY quiz_id
