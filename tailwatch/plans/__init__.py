"""Named queries that run each job and report against a directory containing the six input tables.

Every query takes `(spark, data_dir)` and returns a DataFrame. Queries that persist output write to
a new directory under `spark.checkpoint.dir`; use `tailwatch.jobs` or the CLI to choose the output
path. Constants ending in `_SQL` are independent reference implementations in DuckDB SQL, which the
tests compare with the Spark results.
"""
