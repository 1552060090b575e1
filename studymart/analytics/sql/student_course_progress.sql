WITH per_quiz AS (
    SELECT student_id, quiz_id, true AS tried, min(attempt_date) FILTER (score >= 60) AS passed_at
    FROM quiz_attempt WHERE attempt_date IS NOT NULL GROUP BY ALL
)
SELECT student_id, course_id, enrolled_on,
       count(quiz_id) AS quizzes_total, count(tried) AS quizzes_tried, count(passed_at) AS quizzes_passed,
       CASE WHEN quizzes_tried = 0 THEN 'not_started' WHEN quizzes_passed = quizzes_total THEN 'completed'
            ELSE 'in_progress' END AS status,
       CASE WHEN status = 'completed' THEN max(passed_at) END AS completed_at
FROM (SELECT student_id, course_id, min(enroll_date) AS enrolled_on FROM enrollment
      WHERE student_id IS NOT NULL AND course_id IS NOT NULL GROUP BY ALL)
LEFT JOIN (SELECT course_id, quiz_id FROM quiz JOIN course_module USING (module_id)) USING (course_id)
LEFT JOIN per_quiz USING (student_id, quiz_id)
GROUP BY student_id, course_id, enrolled_on
