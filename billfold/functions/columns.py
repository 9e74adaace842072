"""Column helpers: status sets, the reporting clock, JSON attributes, dates and ids.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and fold into constants where their inputs are literals.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Subscription status sets.  Status is free text, compared trimmed and lower-cased.
LIVE = ("active", "trialing")
VISIBLE = ("active", "trialing", "past_due")


def ts(value: str | datetime) -> Column:
    """A ``timestamp_ntz`` literal for a UTC wall-clock time such as the reporting clock."""
    if isinstance(value, datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(str(value)).cast("timestamp_ntz")


def norm(col: str | Column) -> Column:
    """Trimmed, lower-cased text, as status and plan ids compare."""
    return F.lower(F.trim(F.col(col) if isinstance(col, str) else col))


def is_live(status: str | Column = "status") -> Column:
    return norm(status).isin(*LIVE)


def is_visible(status: str | Column = "status") -> Column:
    return norm(status).isin(*VISIBLE)


def is_active(status: str | Column = "status") -> Column:
    return norm(status) == F.lit("active")


def not_admin(col: str = "administrator") -> Column:
    """True unless the account is an administrator; a NULL flag counts as not."""
    return ~F.coalesce(F.col(col), F.lit(False))


def attr(key: str, col: str = "attributes") -> Column:
    """One key of a JSON object held as text.

    Malformed JSON, JSON null and a missing key give NULL; strings come back
    unquoted and other values as their JSON text.
    """
    return F.get_json_object(F.col(col), f"$.{key}")


def clean_start_date(raw: Column) -> Column:
    """Start-date text cleaned as the migration does it: every 'T' becomes a space,
    every 'Z' is removed, and only the text before the first '.' is kept."""
    return F.substring_index(F.replace(F.replace(raw, F.lit("T"), F.lit(" ")), F.lit("Z"), F.lit("")),
                             ".", 1)


def parse_start_date(cleaned: Column) -> Column:
    """Cleaned start-date text read strictly as ``yyyy-MM-dd HH:mm:ss``; NULL otherwise."""
    return F.when(cleaned.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"),
                  F.try_to_timestamp(cleaned, F.lit("yyyy-MM-dd HH:mm:ss"))).cast("timestamp_ntz")


def calendar_days(start: Column, end: Column) -> Column:
    """Calendar days from ``start``'s date to ``end``'s date (negative when end is earlier)."""
    return F.datediff(F.to_date(end), F.to_date(start))


def hashed_id(*parts: Column | str) -> Column:
    """A stable 63-bit id from natural-key parts: the first 8 bytes of their md5 without the sign.

    Ids derived this way do not depend on partitioning or task retries, so a
    re-run after an executor loss produces the same ids.
    """
    key = F.concat_ws("\u0001", *[F.coalesce(F.col(p) if isinstance(p, str) else p, F.lit("\u0000"))
                                  .cast("string") for p in parts])
    return F.conv(F.substring(F.md5(key), 1, 16), 16, -10).cast("bigint").bitwiseAND(F.lit(2**63 - 1))


def epoch_ts(col: Column) -> Column:
    """Epoch seconds as a UTC ``timestamp_ntz``; NULL and 0 stay NULL."""
    return F.when(col.isNotNull() & (col != 0),
                  F.timestamp_seconds(col.cast("bigint")).cast("timestamp_ntz"))


def iso_millis(col: Column) -> Column:
    """A timestamp as ISO-8601 text with milliseconds and 'Z'."""
    return F.date_format(col, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")
