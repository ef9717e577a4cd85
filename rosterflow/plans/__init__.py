"""Batch jobs, grouped by use case.

Each module provides reusable functions over DataFrames, topics and tables, plus one or more job
entry points that take ``(spark, data_dir)`` and run them on the tables in that directory.
"""
