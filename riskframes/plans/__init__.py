"""Runnable jobs. Each takes a SparkSession and an input directory, and returns its result.

Jobs that write tables also take `output_dir`, the root of a `Warehouse`. If it is omitted, they create
an empty warehouse in the cluster's shared directory. Each `*_sql` module holds the DuckDB reference
queries that the tests use to verify the corresponding job module.
"""
