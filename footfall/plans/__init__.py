"""Batch jobs.

Each module defines the jobs for one topic, which take DataFrames, paths and table names, followed
by predefined queries, which take ``(spark, data_dir)`` and run those jobs on a dataset directory.
"""
