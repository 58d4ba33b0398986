"""Predefined queries. Each takes a SparkSession and a data directory, and returns a DataFrame.

Queries that need to persist data write to a new directory under spark.checkpoint.dir. To choose the
output location, call the corresponding job in `weekglass.jobs`.
"""
