"""Named queries: functions of ``(spark, input_dir)`` that return a DataFrame and publish no output.

Each ``<name>_sql`` module contains the DuckDB reference queries that tests compare with ``<name>``.
"""
