"""Account and device exports of the tracking server, as JSON lines.

The server's API names fields in camelCase; these readers map them to the
table columns with an explicit schema, so an export can stand in for the
``accounts`` or ``devices`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billfold.operators.tablecols import conform

ACCOUNT_EXPORT_SCHEMA = (
    "id BIGINT, name STRING, email STRING, deviceLimit INT, expirationTime STRING, "
    "administrator BOOLEAN, disabled BOOLEAN, attributes STRING")
DEVICE_EXPORT_SCHEMA = (
    "id BIGINT, name STRING, uniqueId STRING, status STRING, disabled BOOLEAN, "
    "lastUpdate STRING")


def _time(col: str) -> F.Column:
    return F.to_timestamp(F.col(col)).cast("timestamp_ntz")


def read_account_export(spark: SparkSession, path: str) -> DataFrame:
    """Accounts from a JSON-lines export, shaped as the ``accounts`` table."""
    raw = spark.read.schema(ACCOUNT_EXPORT_SCHEMA).json(path)
    return conform(raw.select("id", "name", "email", F.col("deviceLimit").alias("devicelimit"),
                              _time("expirationTime").alias("expirationtime"), "administrator",
                              "disabled", "attributes"), "accounts")


def read_device_export(spark: SparkSession, path: str) -> DataFrame:
    """Devices from a JSON-lines export, shaped as the ``devices`` table."""
    raw = spark.read.schema(DEVICE_EXPORT_SCHEMA).json(path)
    return conform(raw.select("id", "name", F.col("uniqueId").alias("uniqueid"), "status",
                              "disabled", _time("lastUpdate").alias("lastupdate")), "devices")
