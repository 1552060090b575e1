SELECT * FROM quiz_attempt
