"""Named queries over a directory of archived tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that wrap an entire job
run it in a new scratch directory and return its output. Each query module has a matching
``*_sql`` module with equivalent DuckDB SQL, used to verify the results independently.
"""
