"""Per-key sequences: the previous value in time order, and runs of consecutive polls.

A plain ``lag`` over ``Window.partitionBy(key)`` sends every row of a key to
one task.  The markets feed has a coin polled about once a minute, and any key
may hold a large share of all rows, so ``previous_value`` works in two levels:
rows are ordered inside (key, day) segments, and each segment's first row is
seeded with the last value of the key's preceding segment.  The largest task
then holds one key's rows of one day, however long the history is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SEGMENT = "__segment"
_SEED = "__seed"
_CARRY = "__carry"


def on_dates(column: str, dates: list[dt.date | None]) -> Column:
    """Whether the date in ``column`` is one of ``dates``; None stands for no date."""
    days = [F.lit(d.isoformat()).cast("date") for d in dates if d is not None]
    found = F.coalesce(F.col(column).isin(*days), F.lit(False)) if days else F.lit(False)
    return found | F.col(column).isNull() if None in dates else found


def order_struct(order: list[str]) -> Column:
    """A struct whose ascending order is ``order`` ascending with nulls last."""
    parts = []
    for name in order:
        parts += [F.col(name).isNull(), F.col(name)]
    return F.struct(*parts)


def previous_value(df: DataFrame, keys: list[str], order: list[str], value: str, out: str,
                   segment: Column | None = None, dates: list[dt.date | None] | None = None) -> DataFrame:
    """Adds ``out``: ``value`` of the preceding row of the same ``keys``.

    Rows are ordered by ``order`` (each ascending, nulls last); a key's first
    row gets null.  Null keys form one group, as in a window.  ``value``
    should be one of the ``order`` columns so that rows tied on the whole
    order share the value and any tie order gives the same result.
    ``segment`` (default: the calendar date of the first order column) cuts
    each key's rows into pieces ordered the same way as the rows. With
    ``dates``, only the rows of those segments are returned (None: those without
    one), with the values they have among all rows.
    """
    seg = segment if segment is not None else F.to_date(F.col(order[0]))
    rows = df.withColumn(_SEGMENT, seg)
    # The last value of every (key, segment): a partial aggregate, so a hot key
    # is combined map-side before the shuffle.
    last = rows.groupBy(*keys, _SEGMENT).agg(F.max_by(F.col(value), order_struct(order)).alias(_CARRY))
    by_segment = Window.partitionBy(*keys).orderBy(F.col(_SEGMENT).asc_nulls_last())
    seeds = last.select(
        *keys,
        _SEGMENT,
        F.lag(_CARRY).over(by_segment).alias(value),
        F.lit(True).alias(_SEED),
    )
    both = rows.withColumn(_SEED, F.lit(False)).unionByName(seeds, allowMissingColumns=True)
    if dates is not None:
        both = both.where(on_dates(_SEGMENT, dates))
    in_segment = Window.partitionBy(*keys, _SEGMENT).orderBy(
        F.col(_SEED).desc(), *[F.col(o).asc_nulls_last() for o in order]
    )
    return (
        both.withColumn(out, F.lag(value).over(in_segment))
        .where(~F.col(_SEED))
        .drop(_SEED, _SEGMENT)
    )


def number_by_time(df: DataFrame, ts: str, out: str) -> DataFrame:
    """Adds ``out``: each row's 1-based position in ascending ``ts`` order.

    ``ts`` values must be distinct and non-null (for example the distinct
    poll times).  Numbering is done in two levels so that no task holds every
    row: rows are numbered inside their calendar day, and each day is offset
    by the number of rows on earlier days, taken from a one-row-per-day count.
    """
    day = "__day"
    rows = df.withColumn(day, F.to_date(F.col(ts)))
    per_day = rows.groupBy(day).agg(F.count(F.lit(1)).alias("__n"))
    earlier = Window.orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_day.select(day, F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__offset"))
    in_day = Window.partitionBy(day).orderBy(ts)
    return (
        rows.withColumn("__i", F.row_number().over(in_day))
        .join(offsets, day)
        .withColumn(out, (F.col("__offset") + F.col("__i")).cast("bigint"))
        .drop(day, "__i", "__offset")
    )


def consecutive_runs(df: DataFrame, keys: list[str], position: str, run_id: str) -> DataFrame:
    """Adds ``run_id``: rows of a key whose integer ``position`` values are consecutive share it.

    Gaps-and-islands: ``position - row_number()`` is constant along a run of
    consecutive positions.  Positions must be distinct per key.
    """
    w = Window.partitionBy(*keys).orderBy(position)
    return df.withColumn(run_id, F.col(position) - F.row_number().over(w))
