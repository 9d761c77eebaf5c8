"""End-to-end jobs, each a function that takes ``(spark, input_dir, output_dir)``.

A job writes named tables, files and models under ``output_dir`` and returns its main result read
back from storage. A rerun overwrites those outputs and leaves other files in the directory
untouched. If ``output_dir`` is omitted, the job uses a new directory under ``spark.checkpoint.dir``.

Jobs that profile, export or train on reviews also accept an ``input_dir`` that holds the corpus as
``train.csv`` and ``test.csv``; see ``sources.tables.Tables``.

Each ``<name>_sql`` module holds the DuckDB reference queries that tests compare ``<name>`` against.
"""
