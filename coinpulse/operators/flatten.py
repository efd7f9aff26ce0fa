"""Unnesting JSON lists held in VARIANT payloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def list_elements(payload: Column, list_name: str) -> Column:
    """The ``list_name`` list of a payload as ``array<variant>``; null when absent, null or not a list."""
    return F.try_variant_get(payload, f"$.{list_name}", "array<variant>")


def flatten_list(df: DataFrame, payload: str, list_name: str, alias: str,
                 keep: list[str] | None = None) -> DataFrame:
    """One row per element of ``payload.list_name`` (an inner lateral flatten).

    Empty, null or absent lists give no rows; a JSON-null element gives one
    row whose element is a VARIANT null, so every field read from it is null.
    The element position is not kept.  Runs as a ``Generate`` inside the
    scan's stage: no shuffle.
    """
    keep = keep or []
    return df.select(*keep, F.explode(list_elements(F.col(payload), list_name)).alias(alias))
