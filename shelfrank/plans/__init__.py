"""Batch jobs.

Every job is called as ``job(spark, data_dir, store_dir=None, **options)`` and returns a DataFrame.
``data_dir`` contains the read-only input tables. ``store_dir`` contains the tables published by
jobs, which take precedence over input tables of the same name.
"""
