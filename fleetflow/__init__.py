"""fleetflow: Spark jobs for the data work around a fleet of MySQL-style databases.

The package turns the raw exports of a database fleet (table copies, change messages,
slow and error logs, metric samples, replication history, lock-wait snapshots,
configuration and index listings) into warehouse tables and reports.

Layout:

- ``sources``: table readers with declared schemas, JDBC extract, validated loads, sinks.
- ``functions``: column expressions shared by several jobs (time buckets, checksums,
  statement fingerprints, nearest-rank percentiles).
- ``operators``: plain ``DataFrame -> DataFrame`` functions, one module per domain.
- ``plans``: named jobs of ``(spark, data_dir)`` that read the fleet tables, run
  operators and write their results.
- ``streaming``: Structured Streaming versions of the jobs that must run continuously.
"""

__version__ = "0.1.0"
