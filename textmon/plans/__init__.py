"""Batch jobs.

Each job takes a SparkSession and the directory of input tables, and returns a DataFrame.
Jobs that also write output accept ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. The ``*_sql`` modules provide DuckDB SQL reference implementations
that the tests compare against.
"""
