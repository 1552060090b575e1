SELECT quiz_id AS quiz_key, quiz_id, title AS quiz_title, sequence AS module_number, max_score
FROM quiz_loads WHERE status = 'accepted'
QUALIFY load_no = max(load_no) OVER (PARTITION BY quiz_id)
