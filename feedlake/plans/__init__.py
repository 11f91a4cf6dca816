"""Batch jobs, with one package per domain.

In each package, ``queries`` runs the jobs on a directory of Parquet datasets, and ``duckdb_sql``
provides independent reference SQL that the tests use to verify the results.
"""
