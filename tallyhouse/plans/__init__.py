"""Predefined queries over a directory of tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Plans never modify ``data_dir``; any writes go to a working copy under
``spark.checkpoint.dir``. Each module has a companion ``<module>_sql`` with independent
reference queries in plain DuckDB SQL, which the tests use to verify the results.
"""
