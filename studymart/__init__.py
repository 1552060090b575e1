"""A star-schema warehouse and analytics jobs for an online learning platform, built on PySpark."""
