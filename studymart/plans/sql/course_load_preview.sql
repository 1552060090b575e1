SELECT course_id,
       CASE WHEN l.status IS NULL THEN 'gone'
            WHEN l.status != 'accepted' THEN l.status
            WHEN h.version_no IS NULL THEN 'new'
            WHEN course_id IN (SELECT course_id FROM opened_versions WHERE is_live) THEN 'changed'
            ELSE 'unchanged' END AS action,
       h.version_no AS current_version_no, h.effective_date AS current_since
FROM (SELECT * FROM course_loads WHERE is_live) l
FULL JOIN (SELECT * FROM archived_dim_course WHERE is_current) h USING (course_id)
