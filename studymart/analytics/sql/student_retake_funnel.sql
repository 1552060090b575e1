WITH counted AS (
    SELECT attempt_number, count(DISTINCT student_id) AS students, count(*) AS pairs,
           count(*) FILTER (attempt_number = first_pass) AS first_passes
    FROM (SELECT *, min(attempt_number) FILTER (score >= 60) OVER (PARTITION BY student_id, quiz_id) AS first_pass
          FROM numbered_tries)
    GROUP BY attempt_number
)
SELECT *, round(1000 * students / first(students) OVER (ORDER BY attempt_number)) / 10 AS pct_of_first_students,
       round(1000 * sum(first_passes) OVER (ORDER BY attempt_number)
             / (SELECT count(DISTINCT (student_id, quiz_id)) FROM numbered_tries)) / 10 AS passed_so_far_pct
FROM counted
