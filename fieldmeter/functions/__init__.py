"""Column expressions. Nothing here triggers a Spark job or uses a Python UDF."""
