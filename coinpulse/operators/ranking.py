"""Top-k lists, global and per group, with deterministic tie-breaking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str) -> DataFrame:
    """The first ``k`` rows by ``order``, numbered 1..k in ``rank_col``.

    Planned as ``TakeOrderedAndProject``: each partition keeps its own best
    ``k`` rows and only those meet in one task, so the input is never
    gathered.  The numbering runs over at most ``k`` rows.  Ties never add
    rows beyond ``k``.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    rank_col: str) -> DataFrame:
    """The first ``k`` rows of every group, numbered in ``rank_col``.

    ``row_number() <= k`` lets Spark insert a partial group limit before the
    shuffle, so at most ``k`` rows per group and partition are exchanged.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("bigint")).where(F.col(rank_col) <= k)
