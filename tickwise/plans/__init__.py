"""Queries and jobs: each takes a SparkSession and the root folder of the
stored tables and returns a DataFrame (jobs also write their tables)."""
