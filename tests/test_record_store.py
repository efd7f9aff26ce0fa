"""Stored landed records and trending reach: equal to counting all landed rows at once, however they are cut into runs."""

import json
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from coinpulse.plans import record_store, staging, trending_reach
from coinpulse.sources.raw import ARCHIVE, MARKETS, TRENDING, read_raw
from coinpulse.sources.store import TableStore
from tests.builders import T1, T3, coin, loaded, raw_rows, trending_coin
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_records_equal_the_landed_rows(spark, store_root, folder):
    feeds = {
        "markets": read_raw(spark, data_dir(folder), MARKETS).unionByName(read_raw(spark, data_dir(folder), ARCHIVE)),
        "trending": read_raw(spark, data_dir(folder), TRENDING),
    }
    want = defaultdict(list)
    for feed, raw in feeds.items():
        for row in raw.collect():
            want[feed, row.data, row.meta].append(row.loaded_at)
    store, bounds = TableStore(spark, store_root), ["2026-01-01", "2026-02-12", "2026-02-20", "2099-01-01"]
    for since, until in zip(bounds, bounds[1:]):
        part = (F.col("loaded_at") >= since) & (F.col("loaded_at") < until)
        if until == bounds[-1]:
            part = part | F.col("loaded_at").isNull()
        record_store.add_records(store, {feed: raw.where(part) for feed, raw in feeds.items()})

    def line(feed, data, meta, times):
        times = [t for t in times if t is not None] or [None]
        return feed, json.dumps(data, sort_keys=True), json.dumps(meta, sort_keys=True), min(times), max(times)

    def parsed(text):
        try:
            value = json.loads(text or "", parse_int=float)  # 12 and 12.0 are the same number
        except ValueError:
            return None
        return value if isinstance(value, dict) else None

    good = {k: v for k, v in want.items() if parsed(k[1]) is not None and parsed(k[2]) is not None}
    rows = record_store.stored_records(store).select("*", F.to_json("payload").alias("p"), F.to_json("meta").alias("m")).collect()
    got = [(*line(r.feed, parsed(r.p), parsed(r.m), [r.first_loaded_at, r.last_loaded_at]), r.copies) for r in rows]
    assert sorted(map(str, got)) == sorted(str((*line(f, parsed(d), parsed(m), t), len(t))) for (f, d, m), t in good.items())
    broken = store.read(record_store.QUARANTINE).groupBy("feed", "data", "meta").agg(F.sum("copies").alias("n")).collect()
    assert {(r.feed, r.data, r.meta): r.n for r in broken} == {k: len(v) for k, v in want.items() if k not in good}


def test_only_touched_dates_are_rewritten(spark, store_root, tmp_path):
    store = TableStore(spark, store_root)
    first = raw_rows(spark, [(coin("a", 1.0, 1.0), T1, loaded(1)), (coin("a", 1.0, 1.0), T3, loaded(1)), ("{cut off", T3, loaded(1))])
    record_store.add_records(store, {"markets": first})
    files = {p for p in (tmp_path / "tables" / record_store.RECORDS).rglob("*.parquet")}
    record_store.add_records(store, {"markets": raw_rows(spark, [(coin("a", 1.0, 1.0), T3, loaded(9)), (coin("a", 1.0, 1.0), None, loaded(9))])})
    kept = {p.parent.name for p in files if p.exists()}
    assert kept == {"fetch_date=2024-01-01"}
    assert sorted(r.copies for r in record_store.stored_records(store).collect()) == [1, 1, 2]
    record_store.add_records(store, {"markets": first.limit(0)})
    assert record_store.stored_records(store).count() == 3 and store.row_count(record_store.QUARANTINE) == 1


def exact_reach(raw):
    """Exact distinct ids over 7 and 28 days, from all polls at once."""
    polls, ids = staging.parse_envelope(raw).where("fetched_at is not null"), defaultdict(set)
    dates = [r[0] for r in polls.select(F.to_date("fetched_at")).distinct().collect()]
    for table, column in trending_reach.IDS.items():
        for r in staging.stg_trending_list(polls, table).select(F.to_date("fetched_at").alias("d"), column).distinct().collect():
            if r[1] is not None:
                ids[staging.TRENDING_LISTS[table][0], r.d].add(r[1])
    return {
        (name, d): [len(set().union(*[ids[name, d - timedelta(days=k)] for k in range(days)])) for days in (7, 28)]
        for name in ("coins", "nfts", "categories") for d in dates
    }


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reach_is_near_the_exact_count(spark, store_root, folder):
    raw, store = read_raw(spark, data_dir(folder), TRENDING), TableStore(spark, store_root)
    late = F.coalesce(F.col("loaded_at") > "2026-02-15", F.lit(True))
    for part in (~late, late, late):  # the last run is a repeat
        trending_reach.add_polls(store, raw.where(part))
    got = {(r.list_name, r.poll_date): [r.reach_7d, r.reach_28d] for r in trending_reach.trending_reach(store).collect()}
    want = exact_reach(raw)
    assert got.keys() == want.keys()
    for key, counts in want.items():
        assert got[key] == pytest.approx(counts, rel=0.05), key


def test_empty_lists_and_many_ids(spark, store_root):
    store = TableStore(spark, store_root)
    many = {"coins": [trending_coin(f"made-up-{i}", 0, 1, 1.0, "$1", "$1") for i in range(30_000)] + [trending_coin("", 0, 1, 1.0, "$1", "$1")]}
    trending_reach.add_polls(store, raw_rows(spark, [(many, T1, loaded(1)), ({"coins": [None]}, "2024-02-20T00:00:00Z", loaded(1)), (many, None, loaded(1))]))
    got = {(r.list_name, r.poll_date.month): (r.reach_7d, r.reach_28d) for r in trending_reach.trending_reach(store).collect()}
    assert got["coins", 1] == pytest.approx((30_001, 30_001), rel=0.05)
    assert got["nfts", 1] == got["coins", 2] == got["categories", 2] == (0, 0) and len(got) == 6
