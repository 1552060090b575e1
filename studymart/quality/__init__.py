"""Data quality checks for the sources before a load and the warehouse after it."""
