-- The fact's rows, with the attributes of their dimensions.
SELECT *, (score >= 60)::INT AS pass_flag FROM attempt_outcomes WHERE outcome = 'loaded'
