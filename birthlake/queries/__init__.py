"""Named queries. Each takes `(spark, data_dir)`, where `data_dir` holds the input tables, and returns a DataFrame.

Each module has a companion `*_sql` module with the equivalent queries in DuckDB SQL. The test suite
compares their results; no job runs that SQL.
"""
