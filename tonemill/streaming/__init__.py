"""Streaming jobs: functions of ``(spark, input_dir, output_dir)`` that update tables incrementally.

Each job processes the available files of its input table in micro-batches and returns the stored
result. Rerunning with the same ``output_dir`` resumes from the checkpoint and reads only new
files. Late data is never dropped, and results do not depend on batch boundaries.
"""
