"""Skipped and older polls added to stored tables: equal to a full build, and to themselves when run again."""

import os

from coinpulse.plans.backfill import QUARANTINE, backfill_market_history
from coinpulse.plans.incremental import Refresh
from coinpulse.sources.store import TableStore
from tests.builders import coin, loaded, raw_rows

TABLES = ["stg_coins_markets", "int_coins_enriched"]


def poll(coin_id, price, day, hour=0, landed=None):
    return coin(coin_id, price, 1.0), f"2024-01-{day:02}T{hour:02}:00:00Z", loaded(landed or 24 * day + hour)


FEED = [
    poll("a", 10.0, 10), poll("b", 20.0, 10), poll("a", 11.0, 10, 6), poll("a", 11.0, 10, 6), poll("a", 12.0, 14), poll(None, 3.0, 14),
    poll("b", 21.0, 18), poll("a", 13.0, 18), poll("a", 14.0, 20),
]
LATE = [
    poll("a", 99.0, 12, landed=480), poll("b", 98.0, 10, 3, landed=480), poll(None, 97.0, 9, landed=480),
    (coin("a", 96.0, 1.0), None, loaded(480)), (coin("a", 96.0, 1.0), None, loaded(480)),
]
ARCHIVE = [poll("a", 5.0, 2, landed=500), poll("a", 6.0, 3, landed=500), poll("gone", 7.0, 3, landed=500)]
BROKEN = [('{"id": "a", "current_pri', "2024-01-04T00:00:00Z", loaded(500)), ("[1]", "2024-01-04T00:00:00Z", loaded(500))]  # cut off on purpose


def rows(store, table):
    return sorted(map(str, store.read(table).drop("ingested_at").collect()))


def files(root):
    return sorted(f"{d}/{f}" for t in TABLES for d, _, names in os.walk(f"{root}/{t}") for f in names if f.endswith(".parquet"))


def test_equals_a_full_build_and_rewrites_only_touched_dates(spark, store_root):
    store = TableStore(spark, f"{store_root}/a")
    Refresh(store, full=True).run(raw_rows(spark, FEED[:6]), None, TABLES)
    Refresh(store).run(raw_rows(spark, FEED + LATE), None, TABLES)
    assert store.row_count("int_coins_enriched") == len(FEED)

    untouched = [f for f in files(store.root) if "int_coins_enriched/fetch_date=2024-01-20" in f]
    backfill_market_history(store, raw_rows(spark, FEED + LATE + ARCHIVE + BROKEN))
    whole = TableStore(spark, f"{store_root}/b")
    Refresh(whole, full=True).run(raw_rows(spark, FEED + LATE + ARCHIVE), None, TABLES)
    for table in TABLES:
        assert rows(store, table) == rows(whole, table)
    assert sorted(r.data for r in store.read(QUARANTINE).collect()) == sorted(r[0] for r in BROKEN)
    first = store.read("int_coins_enriched").where("coin_id = 'a' and fetched_at = '2024-01-10 00:00'").first()
    assert first.prev_price == 6.0

    before = files(store.root)
    backfill_market_history(store, raw_rows(spark, FEED + LATE + ARCHIVE + BROKEN))
    assert files(store.root) == before
    assert untouched and set(untouched) <= set(before)


def test_a_stopped_run_is_finished_by_the_next(spark, store_root, monkeypatch):
    store = TableStore(spark, store_root)
    Refresh(store, full=True).run(raw_rows(spark, FEED), None, TABLES)
    with monkeypatch.context() as patched:
        patched.setattr(TableStore, "overwrite_dates", lambda *_: None)
        backfill_market_history(store, raw_rows(spark, FEED + ARCHIVE))
    assert store.row_count("int_coins_enriched") == len(FEED)
    found = backfill_market_history(store, raw_rows(spark, FEED + ARCHIVE))
    assert found.count() == len(FEED + ARCHIVE)
    assert found.where("coin_id = 'a' and current_price = 10").first().prev_price == 6.0
