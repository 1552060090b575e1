SELECT title AS course_title, skill_name
FROM course_skill_tag JOIN course USING (course_id) JOIN skill USING (skill_id)
