"""Predefined jobs over a directory of recorded finance feeds. Each takes (spark, data_dir) and returns a DataFrame.

Jobs that write tables use a new environment under `spark.checkpoint.dir`, so they never modify a live environment.
Most jobs have a DuckDB SQL file of the same name that independently defines the expected result.
"""
