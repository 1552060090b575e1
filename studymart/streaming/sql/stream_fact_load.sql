-- Without the generated keys.
SELECT * FROM load_fact_quiz_attempt
