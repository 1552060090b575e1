"""Short example jobs that each answer a common question with a single operation.

Like all other jobs, they take a SparkSession and a source directory. Use them as starting points
for new reports.
"""
