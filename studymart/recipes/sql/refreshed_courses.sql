SELECT * FROM course
