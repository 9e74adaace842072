"""Shape helpers for writing rows into the billing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billfold.sources.schemas import schema


def conform(df: DataFrame, table: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Select ``table``'s columns in order, typed as the table declares; columns the
    frame lacks become typed NULLs.  ``extra`` columns are kept after them."""
    cols = []
    present = set(df.columns)
    for field in schema(table).fields:
        value = F.col(field.name) if field.name in present else F.lit(None)
        cols.append(value.cast(field.dataType).alias(field.name))
    return df.select(*cols, *extra)
