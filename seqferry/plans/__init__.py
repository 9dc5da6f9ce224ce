"""Predefined queries over a directory of input tables.

Each query takes a SparkSession and the data directory, and returns a DataFrame. Queries that also write files or
tables accept an ``output`` directory, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
