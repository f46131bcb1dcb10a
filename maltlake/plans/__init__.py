"""Entry points for all jobs and reports, each taking a SparkSession and a directory of exported tables.

The export is read-only. Jobs that modify a data lake run against an isolated copy, restored from the export into
the cluster's shared directory, and their entry points return the data written there.

The ``*_sql`` modules contain equivalent DuckDB queries, which the tests use as reference implementations.
"""
