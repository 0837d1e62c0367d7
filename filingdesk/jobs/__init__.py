"""Batch jobs that write tables. Each is safe to rerun after an interruption.

A job takes DataFrames and a ``Warehouse``. Each has a companion query function that takes
``(spark, data_dir)``, runs the job on a scratch warehouse without modifying the data directory,
and returns the job's output.
"""
