"""Predefined queries over a directory of input tables.

Each query takes a SparkSession and a directory containing ``<table>.parquet`` for the tables defined in
``gapsmith.sources.schemas``, and returns a DataFrame. Queries that run a job write to a new directory
under ``spark.checkpoint.dir``; call the job directly to choose the output location.
"""
