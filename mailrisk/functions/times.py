"""UTC calendar buckets of timestamps, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _utc_wall_clock(ts: str) -> str:
    return f"convert_timezone(current_timezone(), 'UTC', CAST(`{ts}` AS TIMESTAMP_NTZ))"


def utc_month(ts: str) -> Column:
    """'yyyy-MM' of the timestamp column ``ts`` in UTC."""
    return F.expr(f"date_format({_utc_wall_clock(ts)}, 'yyyy-MM')")


def utc_hour(ts: str) -> Column:
    """The timestamp column ``ts`` truncated to its hour in UTC."""
    trunc = f"date_trunc('HOUR', {_utc_wall_clock(ts)})"
    return F.expr(f"CAST(convert_timezone('UTC', current_timezone(), {trunc}) AS TIMESTAMP)")
