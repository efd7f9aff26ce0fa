"""Incremental runs on small made-up feeds: nothing lost, nothing repeated, right previous prices."""

import datetime as dt
import time

import pytest

from coinpulse.operators.graph import connected_components
from coinpulse.plans.incremental import Refresh
from coinpulse.sources.store import TableStore
from tests.builders import coin, loaded, raw_rows

MOVERS = ["stg_coins_markets", "int_coins_enriched", "mart_top_movers"]


def at(hour):
    return f"2024-01-01T{hour:02}:00:00Z"


def run(spark, root, rows, **options):
    Refresh(TableStore(spark, root), **options).run(raw_rows(spark, rows), None, MOVERS)
    return TableStore(spark, root)


def test_a_new_poll_that_loaded_before_rows_already_seen_is_staged(spark, store_root):
    first = [(coin("a", 1.0, 1.0), at(0), loaded(20))]
    run(spark, store_root, first, full=True)
    store = run(spark, store_root, [*first, (coin("a", 2.0, 1.0), at(18), loaded(19))])
    assert sorted(r.current_price for r in store.read("stg_coins_markets").collect()) == [1.0, 2.0]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Tokyo"])
def test_the_mark_is_the_same_in_every_time_zone(spark, store_root, zone, monkeypatch):
    monkeypatch.setenv("TZ", zone)
    time.tzset()
    try:
        first = [(coin("a", 1.0, 1.0), at(10), loaded(10))]
        run(spark, store_root, first, full=True)
        store = run(spark, store_root, [*first, (coin("a", 2.0, 1.0), at(12), loaded(12))])
        assert [(r.fetched_at, r.prev_price) for r in store.read("int_coins_enriched").orderBy("fetched_at").collect()] == [
            (dt.datetime(2024, 1, 1, 10), 0.0), (dt.datetime(2024, 1, 1, 12), 1.0),
        ]
    finally:
        monkeypatch.undo()
        time.tzset()


def test_a_coin_that_comes_back_after_weeks_has_its_last_price(spark, store_root):
    def poll(coin_id, price, day):
        return coin(coin_id, price, 1.0), f"2024-01-{day:02}T00:00:00Z", loaded(24 * day)

    first = [poll("a", 1.0, 1), poll(None, 5.0, 1), poll("b", 2.0, 20)]
    run(spark, store_root, first, full=True)
    store = run(spark, store_root, [*first, poll("a", 3.0, 21), poll("b", 4.0, 21), poll("c", 9.0, 21), poll(None, 6.0, 21)])
    new = store.read("int_coins_enriched").where("fetched_at = '2024-01-21'").collect()
    assert {r.coin_id: r.prev_price for r in new} == {"a": 1.0, "b": 2.0, "c": 0.0, None: 5.0}


def test_ranking_the_same_poll_again_repeats_no_place(spark, store_root):
    rows = [(coin("a", 1.0, 1.0), at(1), loaded(1)), (coin(None, 2.0, 5.0), at(1), loaded(1))]
    run(spark, store_root, rows, full=True)
    store = run(spark, store_root, rows)
    assert sorted(r.mover_rank for r in store.read("mart_top_movers").collect()) == [1, 2]


def test_a_long_chain_is_one_component(spark):
    edges = spark.range(150).selectExpr("id AS src", "id + 1 AS dst")
    both = edges.unionByName(edges.selectExpr("dst AS src", "src AS dst"))
    assert connected_components(both).where("component != 0").count() == 0
