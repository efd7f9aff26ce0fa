"""Worked examples of the pipeline over hand-built feeds, across several runs."""

import pytest
from pyspark.sql import functions as F

from coinpulse.operators.merge import upsert_with_policy
from coinpulse.plans import incremental, marts
from coinpulse.plans.feed_reports import not_null_report
from coinpulse.plans.incremental import Refresh, refresh_all
from coinpulse.sources.raw import landed_before
from coinpulse.sources.store import TableStore
from tests.builders import T1, T2, T3, coin, loaded, raw_rows, trending_coin

MARKET_ROWS = [
    (coin("alpha", 100.0, 1.0), T1, loaded(1)),
    (coin("beta", 50.0, 2.0), T1, loaded(1)),
    (coin("gamma", 8.0, 3.0), T1, loaded(1)),
    (coin("alpha", 110.0, 10.0), T2, loaded(13)),
    (coin("beta", None, -5.0), T2, loaded(13)),
    (coin("alpha", 99.0, -10.0), T3, loaded(25)),
    (coin("beta", 40.0, None), T3, loaded(25)),
    (coin("gamma", 10.0, 25.0), T3, loaded(25)),
]

# (coin, poll) -> (prev_price, price_diff, pct since previous)
EXPECTED_CHANGES = {
    ("alpha", 0): (0, 0, 0), ("beta", 0): (0, 0, 0), ("gamma", 0): (0, 0, 0),
    ("alpha", 12): (100, 10, 10), ("beta", 12): (50, -50, -100),
    ("alpha", 24): (110, -11, -10), ("beta", 24): (0, 0, 0), ("gamma", 24): (8, 2, 25),
}

TABLES = ["stg_coins_markets", "int_coins_enriched", "mart_top_movers"]


def _changes(rows):
    out = {}
    for r in rows:
        hours = int((r.fetched_at - r.fetched_at.replace(day=1, hour=0)).total_seconds() // 3600)
        out[(r.coin_id, hours)] = (round(r.prev_price, 6), round(r.price_diff, 6), round(r.price_change_pct_since_prev, 6))
    return out


def test_price_changes_and_leaderboard_over_two_runs(spark, store_root):
    raw = raw_rows(spark, MARKET_ROWS)
    store = TableStore(spark, store_root)
    Refresh(store, full=True).run(landed_before(raw, loaded(20)), None, TABLES)
    Refresh(store).run(raw, None, TABLES)
    assert _changes(store.read("int_coins_enriched").collect()) == EXPECTED_CHANGES
    movers = {(r.coin_id, r.fetched_at.hour, r.fetched_at.day): r.mover_rank for r in store.read("mart_top_movers").collect()}
    assert movers == {("alpha", 12, 1): 1, ("beta", 12, 1): 2, ("gamma", 0, 2): 1, ("beta", 0, 2): 2, ("alpha", 0, 2): 3}

    # A late row stamped T2 changes nothing on the next incremental run.
    late = raw_rows(spark, MARKET_ROWS + [(coin("delta", 5.0, 50.0), T2, loaded(30))])
    before = {t: store.read(t).drop("ingested_at").collect() for t in TABLES}
    Refresh(store).run(late, None, TABLES)
    for t in TABLES:
        assert sorted(map(str, store.read(t).drop("ingested_at").collect())) == sorted(map(str, before[t]))

    # A full refresh takes the late row and leaves one leaderboard.
    Refresh(store, full=True).run(late, None, TABLES)
    assert store.row_count("stg_coins_markets") == 9
    assert store.read("mart_top_movers").count() == 3


def test_incremental_enrichment_equals_full_build(spark, store_root):
    raw = raw_rows(spark, MARKET_ROWS)
    stepwise = TableStore(spark, store_root + "/a")
    for cut in (2, 14, 30):
        Refresh(stepwise, full=not stepwise.exists("int_coins_enriched")).run(landed_before(raw, loaded(cut)), None, TABLES[:2])
    whole = TableStore(spark, store_root + "/b")
    Refresh(whole, full=True).run(raw, None, TABLES[:2])
    cols = [c for c in whole.read("int_coins_enriched").columns if c != "ingested_at"]
    a = sorted(map(str, stepwise.read("int_coins_enriched").select(cols).collect()))
    b = sorted(map(str, whole.read("int_coins_enriched").select(cols).collect()))
    assert a == b


def test_not_null_report_counts_without_removing(spark, store_root):
    raw = raw_rows(spark, MARKET_ROWS)
    trending = raw_rows(spark, [({"coins": [None, trending_coin("a", None, 1, 1.0, "$1", "$1")],
                                  "nfts": [None], "categories": [{"id": None}]}, T1, loaded(1))])
    store = TableStore(spark, store_root)
    refresh_all(store, raw, trending, full=True)
    tables = {t: store.read(t) for t in incremental.STAGING_TABLES}
    report = {(r.table_name, r.column_name): (r.failures, r.passed) for r in not_null_report(tables).collect()}
    assert report[("stg_coins_markets", "current_price")] == (1, False)
    assert report[("stg_coins_markets", "coin_id")] == (0, True)
    assert report[("stg_coins_trending", "coin_id")] == (1, False)
    assert report[("stg_coins_trending", "score")] == (2, False)
    assert report[("stg_trending_categories", "category_id")] == (1, False)
    assert report[("stg_trending_nfts", "nft_id")] == (1, False)
    assert store.row_count("stg_coins_markets") == 8


TRENDING_POLLS = [
    ({"coins": [trending_coin("alpha", 0, 10, 100.0, "$3,000", "$2,000"),
                trending_coin("beta", 5, 11, 50.0, "$0", "$10")]}, T1, loaded(1)),
    ({"coins": [trending_coin("alpha", 4, 51, 110.0, "$1,234.50", None),
                trending_coin("gamma", 10, None, None, "N/A", "$5")]}, T2, loaded(13)),
]
TRENDING_TABLES = ["stg_coins_trending", "int_trending_enriched", "mart_trending_coins"]


def test_trending_metrics_one_run(spark, store_root):
    store = TableStore(spark, store_root)
    Refresh(store, full=True).run(None, raw_rows(spark, TRENDING_POLLS), TRENDING_TABLES)
    rows = {(r.coin_id, r.fetched_at.hour): r for r in store.read("mart_trending_coins").collect()}
    a1 = rows[("alpha", 0)]
    assert (a1.rank_position, str(a1.volume_to_marketcap_ratio), a1.market_tier, a1.trend_category) == (1, "0.666667", "Top 10", "Hot Movers")
    b1 = rows[("beta", 0)]
    assert (b1.rank_position, str(b1.volume_to_marketcap_ratio), b1.market_tier, b1.trend_category) == (6, "0.000000", "Top 50", "Trending")
    a2 = rows[("alpha", 12)]
    assert (a2.rank_position, a2.volume_to_marketcap_ratio, a2.market_tier, a2.trend_category) == (5, None, "Top 100", "Hot Movers")
    g2 = rows[("gamma", 12)]
    assert (g2.rank_position, str(g2.volume_to_marketcap_ratio), g2.market_tier, g2.trend_category) == (11, "0.000000", "Others", "Lower Trend")
    kpis = {(r.total_trending_coins, str(r.avg_rank_position), r.avg_trending_price,
             int(r.total_trending_marketcap), int(r.total_trending_volume)) for r in rows.values()}
    assert kpis == {(3, "5.750000", 65.0, 4235, 2015)}


def test_trending_kpis_cover_each_runs_new_rows(spark, store_root):
    raw = raw_rows(spark, TRENDING_POLLS)
    store = TableStore(spark, store_root)
    Refresh(store, full=True).run(None, landed_before(raw, loaded(5)), TRENDING_TABLES)
    Refresh(store).run(None, raw, TRENDING_TABLES)
    kpis = {r.fetched_at.hour: (r.total_trending_coins, str(r.avg_rank_position), r.avg_trending_price,
                                int(r.total_trending_marketcap), int(r.total_trending_volume))
            for r in store.read("mart_trending_coins").collect()}
    assert kpis == {0: (2, "3.500000", 75.0, 3000, 2010), 12: (2, "8.000000", 55.0, 1235, 5)}


def test_leaderboard_cut_breaks_ties_by_coin_id(spark):
    rows = [(f"c{i:02d}", "", "", 1.0, 1.0, 1.0, 5.0, 0.0, 0.0, 1) for i in range(21)]
    df = spark.createDataFrame(rows, (
        "coin_id string, symbol string, name string, current_price double, market_cap double, "
        "total_volume double, price_change_pct_24h double, price_diff double, "
        "price_change_pct_since_prev double, market_cap_rank bigint"
    )).withColumn("fetched_at", F.lit("2024-01-01 00:00:00").cast("timestamp_ntz")).withColumn(
        "ingested_at", F.current_timestamp()
    )
    got = marts.mart_top_movers(df).collect()
    assert len(got) == 20
    assert "c20" not in {r.coin_id for r in got}
    assert [r.coin_id for r in sorted(got, key=lambda r: r.mover_rank)][:2] == ["c00", "c01"]


def test_schema_policies(spark):
    target = spark.createDataFrame([(1, 10, "x"), (2, 20, "y")], "k int, a int, b string")
    batch = spark.createDataFrame([(2, 21, "p"), (3, 30, "q")], "k int, a int, c string")
    sync = upsert_with_policy(target, batch, ["k"], "sync_all")
    assert sync.columns == ["k", "a", "c"]
    assert sorted(map(tuple, sync.collect())) == [(1, 10, None), (2, 21, "p"), (3, 30, "q")]
    append = upsert_with_policy(target, batch, ["k"], "append_new")
    assert append.columns == ["k", "a", "b", "c"]
    assert sorted(map(tuple, append.collect())) == [(1, 10, "x", None), (2, 21, "y", "p"), (3, 30, None, "q")]
    with pytest.raises(ValueError):
        upsert_with_policy(target, batch, ["k"], "ignore")
    wider = batch.withColumn("b", batch.c)
    ignore = upsert_with_policy(target, wider, ["k"], "ignore")
    assert ignore.columns == ["k", "a", "b"]
    assert sorted(map(tuple, ignore.collect())) == [(1, 10, "x"), (2, 21, "p"), (3, 30, "q")]


def test_upsert_null_keys_never_match_and_repeats(spark):
    target = spark.createDataFrame([(None, 1), (2, 2), (2, 3), (4, 4)], "k int, v int")
    batch = spark.createDataFrame([(None, 9), (2, 7), (2, 8)], "k int, v int")
    got = sorted(map(tuple, upsert_with_policy(target, batch, ["k"]).collect()), key=str)
    assert got == sorted([(None, 1), (4, 4), (None, 9), (2, 7), (2, 8)], key=str)


def test_new_rows_skip_untimed_history_when_seeded(spark, store_root):
    rows = [
        (coin("alpha", 100.0, 1.0), T1, loaded(1)),
        (coin("alpha", 7.0, 1.0), None, loaded(2)),
        (coin("alpha", 110.0, 1.0), T2, loaded(13)),
    ]
    raw = raw_rows(spark, rows)
    store = TableStore(spark, store_root)
    Refresh(store, full=True).run(landed_before(raw, loaded(5)), None, TABLES[:2])
    Refresh(store).run(raw, None, TABLES[:2])
    new = [r for r in store.read("int_coins_enriched").collect() if r.fetched_at is not None and r.fetched_at.hour == 12]
    assert [(r.current_price, r.prev_price) for r in new] == [(110.0, 100.0)]


def test_rank_changes_between_full_polls(spark):
    # Made-up polls: full polls at 00:00, 01:00, 02:00, 03:00 and 04:00; a
    # watch-list poll of coin "a" at 01:30 must not count as a full poll.
    import json

    from coinpulse.plans import market_reports, staging
    from coinpulse.sources.raw import RAW_SCHEMA

    def landed(coin_id, rank, at, updated=None, ids=None):
        meta = {"fetched_at": f"2024-01-01T{at}:00Z", "request_id": 1, "endpoint": "coins/markets"}
        if ids is not None:
            meta["ids"] = ids
        payload = coin(coin_id, 1.0, 0.0, updated or f"2024-01-01T{at}:00Z", market_cap_rank=rank)
        return (json.dumps(payload), json.dumps(meta), loaded(1))

    rows = [
        landed("a", 3, "00:00"), landed("b", 1, "00:00"),
        landed("a", 2, "01:00"), landed("b", 1, "01:00"),
        landed("a", 9, "01:30", ids="a"),
        landed("a", None, "02:00"), landed("b", 3, "02:00"),
        # Two rows of "a" in one poll: the later last_updated (rank 2) is kept.
        landed("a", 5, "03:00", updated="2024-01-01T02:59:00Z"), landed("a", 2, "03:00"),
        landed("a", 1, "04:00"), landed("b", 3, "04:00"),
    ]
    env = staging.parse_envelope(spark.createDataFrame(rows, RAW_SCHEMA))
    got = sorted(
        (r.coin_id, r.fetched_at.hour, r.market_cap_rank, r.prev_fetched_at.hour, r.prev_rank, r.rank_delta)
        for r in market_reports.market_rank_changes(staging.stg_coins_markets(env), env).collect()
    )
    assert got == [
        ("a", 1, 2, 0, 3, 1),
        ("a", 4, 1, 3, 2, 1),
        ("b", 2, 3, 1, 1, -2),
    ]
