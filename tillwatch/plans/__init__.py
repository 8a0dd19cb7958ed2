"""Predefined queries, each a function of ``(spark, data_dir)`` that returns a DataFrame.

``data_dir`` is a directory of Parquet tables, as described in ``dataset.Dataset``. Queries that need to
persist data use a scratch warehouse and never write to that directory.

Each query module has a ``_sql`` counterpart with reference implementations in plain DuckDB SQL. These
favour readability over performance, and the tests compare the Spark results against them.
"""
