"""Structured Streaming jobs.

Each ``start_*`` function takes a streaming DataFrame and a ``StreamJob`` and returns the running queries.
Query functions that take ``(spark, data_dir)`` run these jobs on stored input and return their output.
"""
