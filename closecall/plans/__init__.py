"""Batch jobs. Each takes a SparkSession and an input directory and returns a DataFrame.

Jobs that write tables also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. The ``*_sql`` modules contain equivalent DuckDB reference queries, written
independently of the Spark code, and the tests compare the two.
"""
