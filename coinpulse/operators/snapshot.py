"""Snapshots: the rows of a single poll."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_snapshot(df: DataFrame, ts: str = "fetched_at") -> DataFrame:
    """Rows at the table-wide greatest non-null ``ts`` (not each key's latest).

    The greatest value is an uncorrelated scalar subquery, computed by a
    partial aggregate before the filter runs.
    """
    latest = df.select(F.max(ts)).scalar()
    return df.where(F.col(ts) == latest)
