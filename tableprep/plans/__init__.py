"""End-to-end batch jobs.

A job is a function that takes ``(spark, data_dir)`` and returns its main result. Jobs that also
write tables, fitted transformers or reports take an ``out_dir``; see
``tableprep.sources.workspace``. Each module lists its jobs in ``__all__``. Its companion ``_sql``
module holds the equivalent DuckDB queries, which the tests use as a reference implementation.
"""
