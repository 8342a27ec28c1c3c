"""Time buckets aligned to the epoch, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_to_seconds(ts: Column | str, seconds: int) -> Column:
    """Round a timestamp down to a multiple of ``seconds`` since the epoch (UTC)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(c.cast("timestamp"))
    width = seconds * 1_000_000
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))
