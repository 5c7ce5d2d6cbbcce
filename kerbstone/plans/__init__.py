"""Predefined queries over a directory of source tables, called as ``query(spark, data_dir)``.

Queries that write output accept an optional ``target``, the root path of a table store. By
default, they write to a scratch store that exists for the lifetime of the Spark application.

Each module has a ``<module>_sql`` counterpart with equivalent DuckDB SQL, used as a test reference.
"""
