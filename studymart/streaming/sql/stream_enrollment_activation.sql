SELECT enrollment_id, count(attempt_date) AS attempts, min(attempt_date) AS first_attempt_at, attempts > 0 AS activated
FROM enrollment e
LEFT JOIN course_attempts a
       ON a.student_id = e.student_id AND a.course_id = e.course_id
          AND attempt_date::DATE >= enroll_date AND attempt_date::DATE <= enroll_date + 13
GROUP BY enrollment_id
