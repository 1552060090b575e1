-- Without the generated key.
SELECT * FROM dim_course
