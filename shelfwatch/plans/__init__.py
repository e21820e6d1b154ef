"""Whole jobs: read the tables under a folder, run, return a DataFrame.

Every job takes ``(spark, tables_dir)`` plus keyword parameters with
defaults, so it can be scheduled or called interactively the same way.
Clock parameters default to the landed data's own clock (see ``defaults``),
which keeps re-runs reproducible.
"""
