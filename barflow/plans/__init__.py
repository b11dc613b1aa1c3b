"""Batch jobs that fetch, load and maintain the bar table.

Each module defines jobs that take DataFrames and table names, followed by queries of the form
``query(spark, data_dir)`` that run those jobs on the datasets in a data directory. Queries never
modify their input: jobs that write are given their own tables in a scratch database.
"""
