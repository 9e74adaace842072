"""Column expressions shared by the operators (all built-in Spark functions)."""

from billfold.functions.columns import (
    LIVE, VISIBLE, ts, norm, is_live, is_visible, is_active, not_admin, attr,
    clean_start_date, parse_start_date, calendar_days, hashed_id, epoch_ts, iso_millis,
)

__all__ = [
    "LIVE", "VISIBLE", "ts", "norm", "is_live", "is_visible", "is_active", "not_admin", "attr",
    "clean_start_date", "parse_start_date", "calendar_days", "hashed_id", "epoch_ts", "iso_millis",
]
