"""Mailbox relationship analytics on Spark.

The package turns mail header facts (``messages`` and ``recipients``) into a
per-tenant correspondent directory and relationship reports: who each account
holder writes to most, how that changes over time, who is owed a reply and who
has fallen out of touch.  Every function takes and returns DataFrames and
processes all tenants in one job; ``user_id`` leads every join, group and
window key.

Sub-packages:

* ``functions``  column expressions and reusable distributed helpers
* ``sources``    table schemas, readers and file formats (CSV, snapshots, JSON)
* ``operators``  the data work: identity resolution, activity, series,
                 reports, header extraction, sync bookkeeping, quality checks
* ``plans``      composed jobs (directory rebuild, report bundle, refresh)
* ``streaming``  Structured Streaming ingest and sync-state jobs
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
