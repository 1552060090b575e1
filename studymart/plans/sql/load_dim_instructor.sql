SELECT instructor_id AS instructor_key, instructor_id, name
FROM instructor_loads WHERE status = 'accepted'
QUALIFY load_no = max(load_no) OVER (PARTITION BY instructor_id)
