"""Whole jobs: read the tables of a folder, run a job, return its result.

Every job takes ``(spark, folder)`` where ``folder`` holds the raw tables as
``<name>.parquet``. Jobs that must write (reports, cleaned tables, landed
feeds) write under the session's checkpoint folder and return what they wrote.
Reference SQL constants beside the jobs state the same results for DuckDB over
the raw tables, registered as views under their table names.
"""
