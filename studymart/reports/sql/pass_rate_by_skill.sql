SELECT skill_id, skill_name, count(DISTINCT f.course_id) AS courses, count(DISTINCT student_id) AS students,
       count(student_id) AS attempts, round(1000 * sum(pass_flag) / count(student_id)) / 10 AS pass_rate_pct
FROM skill
LEFT JOIN (SELECT DISTINCT * FROM course_skill_tag) t USING (skill_id)
LEFT JOIN loaded_attempts f ON f.course_id = t.course_id
GROUP BY ALL
