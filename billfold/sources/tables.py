"""Load the billing tables of one folder as DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from billfold.session import ensure_utc
from billfold.sources.schemas import SCHEMAS_DDL, schema


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the table's explicit schema."""
    return spark.read.schema(schema(name)).parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazily loaded billing tables of one folder, addressable as attributes.

    Overrides replace a table with another DataFrame (a later snapshot, or the
    output of an earlier step) without touching the others.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None, **overrides: DataFrame):
        self.spark = spark
        self.folder = folder
        self._frames: dict[str, DataFrame] = dict(overrides)
        ensure_utc(spark)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS_DDL:
            raise AttributeError(name)
        frames = self.__dict__["_frames"]
        if name not in frames:
            if self.folder is None:
                raise AttributeError(f"table {name} was not given")
            frames[name] = read_table(self.spark, self.folder, name)
        return frames[name]

    def replace(self, **frames: DataFrame) -> "Tables":
        """A copy of this set with some tables swapped for new frames."""
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.folder, **merged)


def load_tables(spark: SparkSession, folder: str) -> Tables:
    """The billing tables stored as Parquet files in ``folder``."""
    return Tables(spark, folder)
