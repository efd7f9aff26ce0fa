"""Dashboard labels derived from ranks and trending positions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Market-cap tiers by rank, bounds inclusive; any other rank (0, negative,
# over 100) is 'Others'.
MARKET_TIERS = [(1, 10, "Top 10"), (11, 50, "Top 50"), (51, 100, "Top 100")]
MARKET_TIER_OTHER = "Others"

# Trending categories by 1-based position in the trending list, bounds inclusive.
TREND_CATEGORIES = [(1, 5, "Hot Movers"), (6, 10, "Trending")]
TREND_CATEGORY_OTHER = "Lower Trend"


def _banded(value: Column, bands: list[tuple[int, int, str]], other: str) -> Column:
    expr = None
    for low, high, label in bands:
        cond = value.between(low, high)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(other)


def market_tier(rank: Column) -> Column:
    return _banded(rank, MARKET_TIERS, MARKET_TIER_OTHER)


def trend_category(position: Column) -> Column:
    return _banded(position, TREND_CATEGORIES, TREND_CATEGORY_OTHER)
