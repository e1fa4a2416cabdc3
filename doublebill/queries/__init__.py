"""Predefined queries that take ``(spark, data_dir)``, run a job end to end and return its result.

``data_dir`` contains the tables listed in ``sources.tables.INPUT_TABLES``. Job output is written to
scratch space; call the job directly to choose the output path. Where available, a query is followed
by an equivalent DuckDB statement (``<NAME>_SQL``) that the tests use as a reference.
"""
