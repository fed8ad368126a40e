"""Predefined queries: functions that take a SparkSession and data directory and return a DataFrame.

Queries that write tables or checkpoints use a new directory under `spark.checkpoint.dir`, and
their results stay readable until the application ends. Streaming queries replay the recorded
loads, stopping and restarting after each one.

Most modules have a `_sql` counterpart with DuckDB reference queries that tests compare against.
"""
