"""Price arithmetic used by the enriched tables and the trending mart."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def price_diff(current: Column, previous: Column) -> Column:
    """``current - previous``, or 0 when there is no previous price (0)."""
    return F.when(previous == 0.0, F.lit(0.0)).otherwise(current - previous)


def price_change_pct(current: Column, previous: Column) -> Column:
    """Percent change since the previous price, or 0 when that price is 0."""
    return F.when(previous == 0.0, F.lit(0.0)).otherwise((current - previous) / previous * 100)


def rank_position(score: Column) -> Column:
    """1-based trending position from a 0-based score; a missing score counts as 0."""
    return F.coalesce(score, F.lit(0)) + 1


def half_up(value: Column, scale: int, precision: int = 38) -> Column:
    """Round half up to ``scale`` places as ``decimal(precision, scale)``."""
    return F.round(value, scale).cast(f"decimal({precision},{scale})")


def liquidity_ratio(volume: Column, cap: Column) -> Column:
    """Volume over market cap, half up to 6 places, when the cap is positive.

    A zero or null cap gives 0 whatever the volume; a positive cap with a null
    volume gives null.
    """
    ratio = half_up(volume.cast("decimal(38,0)") / cap.cast("decimal(38,0)"), 6)
    return F.when(cap > 0, ratio).otherwise(F.lit(0).cast("decimal(38,6)"))
