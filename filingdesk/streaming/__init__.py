"""Structured Streaming jobs that read from a landing directory and resume from checkpoints.

Each job has a matching query function that takes ``(spark, data_dir)`` and replays a whole table
through the job in several deliveries, stopping and restarting the stream after each one.
"""
