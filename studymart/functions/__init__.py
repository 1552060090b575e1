"""Column expressions shared by the loads and reports. All use only Spark built-in functions."""
