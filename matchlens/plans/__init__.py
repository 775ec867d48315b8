"""Batch analyses.

Each module defines DataFrame transforms, followed by queries that take
``(spark, data_dir)`` and apply those transforms to a directory of input tables.
"""
