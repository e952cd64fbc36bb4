"""Predefined queries that run the library's jobs on a directory of the shop's input tables.

Each query takes `(spark, data_dir)` and returns a DataFrame. Intermediate output goes to a new
directory under `spark.checkpoint.dir`, so live tables are never modified. Each module has a
companion `*_sql` module with the equivalent DuckDB SQL, which the tests use as a reference.
"""
