"""Predefined queries over a data directory, each a function of `(spark, data_dir)`.

Queries that write output use a new directory under `spark.checkpoint.dir`, which exists for the
lifetime of the application. Use `cartscore.jobs` to run the same logic with custom paths.

The `*_SQL` constants are DuckDB reference implementations over views named after the tables.
They share no code with the Spark queries, and the tests compare the results of the two.
"""
