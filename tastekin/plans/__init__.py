"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

Queries that write tables, a model or a report also take an ``output`` path. If it is omitted, they
write to scratch space, which is kept for the lifetime of the Spark application.

Each module has a ``_sql`` counterpart with reference implementations in plain DuckDB SQL. These
follow the definitions directly and are not optimized; the tests compare the two.
"""
