"""Batch jobs that modify stored tables.

Each module defines jobs that operate on a ``Lakehouse``, followed by query functions that take
``(spark, data_dir)``, run those jobs in a scratch lakehouse and return the written data.
"""
