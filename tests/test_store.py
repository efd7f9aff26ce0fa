"""Stored tables: dates as folders, marks, upserts that touch only their dates, and failed writes."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from coinpulse.sources.store import TableStore

SCHEMA = "k int, fetched_at timestamp_ntz"


def _rows(spark, rows):
    """``rows`` of (k, day of January 2024 or None)."""
    return spark.createDataFrame([(k, d and dt.datetime(2024, 1, d)) for k, d in rows], SCHEMA)


def _keys(store, table="t", **options):
    return sorted(r.k for r in store.read(table, **options).collect())


def _files(root, day=None):
    below = f"{root}/t" + (f"/fetch_date=2024-01-{day:02}" if day else "")
    return sorted(f"{d}/{f}" for d, _, names in os.walk(below) for f in names if f.endswith(".parquet"))


def test_append_replace_and_marks(spark, store_root):
    store = TableStore(spark, store_root)
    assert not store.exists("t")
    store.append("t", _rows(spark, [(1, 1), (2, 2), (7, None)]))
    store.append("t", _rows(spark, [(3, 5)]))
    assert store.row_count("t") == 4
    assert store.mark("t") == dt.datetime(2024, 1, 5)
    assert _keys(store, since=dt.datetime(2024, 1, 2, 23)) == [2, 3]
    store.replace("t", _rows(spark, [(9, 3)]))
    assert _keys(store) == [9]
    # Another session finds the same table, as ordinary Parquet by date.
    assert _keys(TableStore(spark, store_root)) == [9]
    assert TableStore(spark, store_root).mark("t") == dt.datetime(2024, 1, 3)
    assert spark.read.parquet(f"{store_root}/t").where("fetch_date = '2024-01-03'").count() == 1


def test_a_replayed_batch_replaces_itself(spark, store_root):
    store = TableStore(spark, store_root)
    for batch_id, rows in ((0, [(1, 1)]), (0, [(1, 1)]), (1, [(2, 1), (3, 2)])):
        store.append_batch("t", _rows(spark, rows), "/checkpoints/a", batch_id)
    store.append_batch("t", _rows(spark, [(4, 1)]), "/checkpoints/b", 0)
    assert _keys(store) == [1, 2, 3, 4]
    assert store.read("t").columns == ["k", "fetched_at"]


@pytest.mark.parametrize("write", ["append", "replace"])
def test_rows_that_fail_to_compute_change_nothing(spark, store_root, write):
    store = TableStore(spark, store_root)
    store.append("t", _rows(spark, [(1, 1)]))
    bad = _rows(spark, [(2, 2)]).withColumn("k", F.raise_error("not a number").cast("int"))
    with pytest.raises(Exception, match="not a number"):
        getattr(store, write)("t", bad)
    assert _keys(TableStore(spark, store_root)) == [1]


def test_upsert_rewrites_only_the_dates_it_touches(spark, store_root):
    store = TableStore(spark, store_root)
    store.replace("t", _rows(spark, [(1, 1), (2, 1), (5, 2), (6, None)]))
    other, untimed = _files(store_root, 2), len(_files(store_root))
    store.upsert("t", _rows(spark, [(2, 1), (3, 1), (4, 3)]), ["k", "fetched_at"])
    assert _keys(store) == [1, 2, 3, 4, 5, 6]
    assert _files(store_root, 2) == other and len(_files(store_root)) >= untimed
    store.upsert("t", _rows(spark, [(6, None)]), ["k", "fetched_at"], match_nulls=True)
    assert _keys(store) == [1, 2, 3, 4, 5, 6]


def test_changed_columns_follow_the_policy(spark, store_root):
    store = TableStore(spark, store_root)
    store.replace("t", _rows(spark, [(1, 1)]).withColumn("old", F.lit("x")))
    wider = _rows(spark, [(2, 2)]).select(F.col("k").cast("double").alias("k"), "fetched_at", F.lit("y").alias("new"))
    with pytest.raises(ValueError, match="old"):
        store.append("t", wider)
    assert _keys(store) == [1]
    store.append("t", wider.withColumn("old", F.lit("z")))
    assert store.read("t").dtypes == [("k", "int"), ("fetched_at", "timestamp_ntz"), ("old", "string")]
    store.append("t", wider, policy="sync_all")
    assert store.read("t").dtypes == [("k", "double"), ("fetched_at", "timestamp_ntz"), ("new", "string")]
    assert sorted((r.k, r.new) for r in store.read("t").collect() if r.new) == [(2.0, "y")]
    assert store.row_count("t") == 3
    store.append("t", _rows(spark, [(4, 4)]).withColumn("more", F.lit(1)), policy="append_new")
    assert store.read("t").columns == ["k", "fetched_at", "new", "more"]


def test_tables_without_rows_keep_their_columns(spark, store_root):
    store = TableStore(spark, store_root)
    store.replace("t", _rows(spark, []))
    assert store.read("t").columns == ["k", "fetched_at"] and store.mark("t") is None
    store.append("t", _rows(spark, [(1, 1)]))
    store.replace("t", _rows(spark, []))
    assert store.row_count("t") == 0
    store.replace("plain", spark.createDataFrame([], "x int"))
    assert store.read("plain").columns == ["x"]
