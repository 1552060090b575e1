SELECT student_id, quiz_id, score, ((score >= 60) IS TRUE)::INT AS pass_flag FROM quiz_attempt
