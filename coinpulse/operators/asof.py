"""As-of join: each event row takes the latest fact row of its key at or before its time.

Spark has no as-of join, and a window over each key would gather a hot key's
whole history into one task.  Facts and events are unioned and cut into
(key, day) segments.  Inside a segment a running ``last(ignorenulls)`` finds
the latest fact so far; the fact carried in from earlier days arrives as one
seed row per segment, computed from a small per-segment aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_TAG = "__is_event"
_SEG = "__segment"
_FACT = "__fact"
_SEED = "__seed"


def asof_latest(events: DataFrame, facts: DataFrame, key: str, ts: str, fact_cols: list[str],
                tie_break: list[str], out: str) -> DataFrame:
    """Adds struct column ``out`` (``fact_cols`` of the matched fact, or null) to ``events``.

    ``facts`` must have ``key``, ``ts`` and ``fact_cols``; keys and times of
    both sides must be non-null.  A fact matches an event of the same key
    whose ``ts`` is greater or equal.  Among facts at the greatest such time
    the one greatest by ``tie_break`` (nulls lowest) wins.
    """
    fact_struct = F.struct(*[F.col(c) for c in fact_cols])
    fact_rank = F.struct(F.col(ts), *[F.col(c) for c in tie_break])
    fact_rows = facts.select(
        F.col(key), F.col(ts), fact_struct.alias(_FACT), fact_rank.alias("__rank"),
        F.lit(False).alias(_TAG), F.lit(False).alias(_SEED),
    )
    event_rows = events.withColumn(_TAG, F.lit(True)).withColumn(_SEED, F.lit(False))
    both = (
        event_rows.unionByName(fact_rows, allowMissingColumns=True)
        .withColumn(_SEG, F.to_date(F.col(ts)))
    )
    # Latest fact of each (key, day) segment, then the latest fact of all
    # earlier segments of the key: one row per segment.
    per_segment = both.groupBy(key, _SEG).agg(F.max_by(_FACT, "__rank").alias("__seg_last"))
    earlier = Window.partitionBy(key).orderBy(_SEG).rowsBetween(Window.unboundedPreceding, -1)
    seeds = per_segment.select(
        key, _SEG,
        F.last("__seg_last", ignorenulls=True).over(earlier).alias(_FACT),
        F.lit(False).alias(_TAG), F.lit(True).alias(_SEED),
    )
    rows = both.unionByName(seeds, allowMissingColumns=True)
    running = (
        Window.partitionBy(key, _SEG)
        .orderBy(F.col(_SEED).desc(), F.col(ts), F.col(_TAG), F.col("__rank"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matched = rows.withColumn(out, F.last(_FACT, ignorenulls=True).over(running))
    return matched.where(F.col(_TAG)).drop(_TAG, _SEG, _FACT, _SEED, "__rank")
