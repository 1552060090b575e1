SELECT course_id, title, module_id, sequence FROM course LEFT JOIN course_module USING (course_id)
