"""Runnable jobs: each reads the stored tables of a data folder and returns a result.

Every job takes a ``SparkSession`` and the folder holding the tables
(``<folder>/<table>.parquet``), pins the session to UTC, and writes the
layers it owns under ``spark.checkpoint.dir``.
"""
