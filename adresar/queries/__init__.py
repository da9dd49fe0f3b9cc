"""Predefined jobs and reports over a `Dataset` folder.

Each takes `(spark, folder)` and returns a DataFrame. Jobs that write tables use a temporary
warehouse and return the data read back from it.
"""
