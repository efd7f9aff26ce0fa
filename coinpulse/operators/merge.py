"""Merging a batch into stored rows: upsert by key and the three schema-change policies.

``upsert`` keeps the stored rows whose key equals no batch key and adds every
batch row; nothing is deleted otherwise.  A key with a null part never
matches, so such stored rows stay.  The batch keys meet the stored rows in a
left-anti join, which Spark broadcasts when the batch's keys are small and
shuffles (with skew splitting) when they are not.

Policies for a batch whose columns differ from the stored table:

* ``ignore`` (default): keep the stored columns, drop new batch columns, and
  fail when the batch lacks a stored column;
* ``append_new``: keep the stored columns and add the batch's new ones; a
  batch row lacking a stored column takes it from the stored rows its key
  replaces (the greatest non-null value if they disagree);
* ``sync_all``: adopt exactly the batch's columns and types; stored rows lose
  dropped columns and get null in new ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

POLICIES = ("ignore", "append_new", "sync_all")


def _non_null_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.where(cond)


def upsert(target: DataFrame, batch: DataFrame, keys: list[str], match_nulls: bool = False) -> DataFrame:
    """Stored rows not replaced by the batch, then every batch row (columns as ``target``).

    With ``match_nulls``, a null key part equals another null.
    """
    if match_nulls:
        batch_keys = batch.select(*[F.col(k).alias(f"batch_{k}") for k in keys]).distinct()
        same = [F.col(k).eqNullSafe(F.col(f"batch_{k}")) for k in keys]
        kept = target.join(batch_keys, same, "left_anti").select(*target.columns)
    else:
        batch_keys = _non_null_keys(batch.select(*keys), keys).distinct()
        kept = target.join(batch_keys, keys, "left_anti").select(*target.columns)
    return kept.unionByName(batch.select(*target.columns))


def align_ignore(target: DataFrame, batch: DataFrame) -> DataFrame:
    """The batch under the stored columns; a missing stored column is an error."""
    missing = [c for c in target.columns if c not in batch.columns]
    if missing:
        raise ValueError(f"batch lacks stored columns {missing}; nothing was written")
    types = dict(target.dtypes)
    return batch.select(*[F.col(c).cast(types[c]).alias(c) for c in target.columns])


def align_sync_all(target: DataFrame, batch: DataFrame) -> DataFrame:
    """The stored rows under exactly the batch's columns and types."""
    have = set(target.columns)
    return target.select(*[
        (F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in batch.schema.fields
    ])


def align_append_new(target: DataFrame, batch: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """The stored rows with the batch's new columns, and the batch with stored columns it lacks from the rows it replaces."""
    new_cols = [f for f in batch.schema.fields if f.name not in target.columns]
    lacking = [c for c in target.columns if c not in batch.columns]
    widened = target.select(*target.columns, *[F.lit(None).cast(f.dataType).alias(f.name) for f in new_cols])
    if lacking and not keys:  # nothing is replaced
        batch = batch.select("*", *[F.lit(None).cast(target.schema[c].dataType).alias(c) for c in lacking])
    elif lacking:
        carried = _non_null_keys(target, keys).groupBy(*keys).agg(*[F.max(c).alias(c) for c in lacking])
        batch = batch.join(carried, keys, "left")
    return widened, batch.select(*widened.columns)


def align_stored(target: DataFrame, batch: DataFrame, keys: list[str], policy: str = "ignore") -> tuple[DataFrame, DataFrame]:
    """Stored rows and batch under the columns that ``policy`` gives the table (see the module notes)."""
    if policy == "ignore":
        return target, align_ignore(target, batch)
    if policy == "sync_all":
        return align_sync_all(target, batch), batch
    if policy == "append_new":
        return align_append_new(target, batch, keys)
    raise ValueError(f"unknown schema policy {policy!r}; use one of {POLICIES}")


def upsert_with_policy(target: DataFrame, batch: DataFrame, keys: list[str], policy: str = "ignore",
                       match_nulls: bool = False) -> DataFrame:
    """``upsert`` after reconciling columns by ``policy``."""
    before, now = align_stored(target, batch, keys, policy)
    return upsert(before, now, keys, match_nulls)
