SELECT skill_id, skill_name, course_id, price FROM skill JOIN course_skill_tag USING (skill_id) JOIN course USING (course_id)
