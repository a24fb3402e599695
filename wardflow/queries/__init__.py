"""Predefined jobs over a folder of Parquet tables, each a function taking ``(spark, data_dir)``.

Jobs that persist data write to a new warehouse in the cluster's shared folder and return the results
read back from it. The input folder is never modified.

Each ``*_sql`` module defines the equivalent DuckDB SQL for its sibling module; the tests compare their results.
"""
