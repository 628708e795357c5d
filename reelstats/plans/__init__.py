"""Runnable jobs.

Each report function takes a session and a data folder holding the tables
as ``<name>.parquet`` and returns a DataFrame; file-to-file jobs and
incremental jobs also take output and state paths.  ``reelstats.plans.cli``
runs the file-to-file jobs from the command line.
"""
