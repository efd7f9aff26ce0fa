"""Jobs that keep tables at a location: leaderboards of earlier runs stay, and broken records are set aside with their text."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from coinpulse.plans import incremental, jobs
from coinpulse.plans.incremental import Refresh, column_report
from coinpulse.sources.store import TableStore
from tests.builders import coin, loaded, raw_rows
from tests.conftest import data_dir


def test_a_second_leaderboard_keeps_the_first(spark, store_root, monkeypatch):
    clock = iter(dt.datetime(2030, 1, day, tzinfo=dt.timezone.utc) for day in range(1, 9))
    monkeypatch.setattr(incremental, "utc_now", lambda: next(clock))
    lists = [jobs.stored_mart_top_movers(spark, data_dir("sf0.001"), store_root).drop("ingested_at").collect() for _ in range(2)]
    assert lists[0] == lists[1] and len(lists[0]) > 0
    stored = TableStore(spark, store_root).read("mart_top_movers")
    assert stored.count() == 2 * len(lists[0]) and stored.select("ingested_at").distinct().count() == 2


def test_broken_records_keep_their_text(spark, tmp_path):
    # Texts that are broken on purpose: cut off, a list, and a key given twice.
    broken = ['{"id": "a", "curr', "[1, 2]", '{"id": "a", "id": "b"}']
    rows = [(text, "2024-01-01T00:00:00Z", loaded(1)) for text in broken] + [(coin("a", 1.0, 1.0), None, loaded(1))]
    for feed, job in (("raw_coins_markets", jobs.ingest_raw_markets), ("raw_coins_trending", jobs.ingest_raw_trending)):
        raw_rows(spark, rows).write.parquet(str(tmp_path / f"{feed}.parquet"))
        assert job(spark, str(tmp_path), str(tmp_path / "tables")).count() == 1
        set_aside = TableStore(spark, str(tmp_path / "tables")).read(f"{feed}_quarantine")
        assert sorted(r.data for r in set_aside.collect()) == sorted(broken)


def test_changed_models_follow_each_tables_policy(spark, store_root):
    first = [(coin("a", 1.0, 1.0), "2024-01-01T00:00:00Z", loaded(1))]
    later = [*first, (coin("a", 2.0, 1.0), "2024-01-02T00:00:00Z", loaded(25))]
    tables = ["stg_coins_markets", "int_coins_enriched", "mart_top_movers"]

    def revise(table, rows):
        named = rows.withColumn("feed", F.lit("markets"))
        return named if table == "stg_coins_markets" else named.drop("symbol")

    store = TableStore(spark, store_root)
    Refresh(store, full=True).run(raw_rows(spark, first), None, tables)
    Refresh(store, revise=revise).run(raw_rows(spark, later), None, tables)
    report = {(r.table_name, r.column_name): (r.row_count, r.filled_rows) for r in column_report(store, tables).collect()}
    assert ("stg_coins_markets", "feed") not in report and report["stg_coins_markets", "symbol"] == (2, 2)
    for table in tables[1:]:
        assert (table, "symbol") not in report and report[table, "feed"] == (2, 1)
    # A later run finds its previous prices in the changed table.
    Refresh(store, revise=revise).run(raw_rows(spark, [*later, (coin("a", 3.0, 1.0), "2024-01-03T00:00:00Z", loaded(49))]), None, tables)
    assert store.read("int_coins_enriched").where("current_price = 3").first().prev_price == 2.0
    # A model that lacks a stored column of a table that keeps its own changes nothing.
    newest = raw_rows(spark, [(coin("a", 4.0, 1.0), "2024-01-04T00:00:00Z", loaded(73))])
    with pytest.raises(ValueError, match="name"):
        Refresh(store, revise=lambda table, rows: rows.drop("name")).run(newest, None, tables)
    assert store.row_count("stg_coins_markets") == 3
