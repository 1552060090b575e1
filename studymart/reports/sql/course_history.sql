SELECT * EXCLUDE (version_no, category) FROM dim_course
