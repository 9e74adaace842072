"""billfold: subscription billing and device-entitlement analytics on Apache Spark.

Reports, audits, table changes, backfills and the billing-event fold are plain
DataFrame functions.  ``billfold.jobs`` wires each one to a folder of Parquet
tables; ``billfold.sources`` loads those tables with explicit schemas.
"""

__all__ = ["AS_OF"]

AS_OF = "2025-01-01 00:00:00"
