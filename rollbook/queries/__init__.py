"""Jobs and reports, each exposed as a function ``(spark, data_folder) -> DataFrame``.

``data_folder`` contains the Parquet tables declared in ``tables``. Queries that write files or
tables use a new ``Workspace`` and return the stored result.

Each module has a companion ``<module>_sql`` with equivalent DuckDB SQL over the same tables.
That SQL is the reference implementation the queries are tested against; no job runs it.
"""
