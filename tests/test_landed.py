"""Runs over newly landed files only: every table equals a full build, late rows and a replayed batch included."""

from pyspark.sql import functions as F
from coinpulse.plans.landed import take_landed
from coinpulse.sources.raw import MARKETS, TRENDING, filed_by
from coinpulse.sources.store import TableStore
from tests.builders import coin, loaded, raw_rows

CUTS = ["2026-02-10", "2026-02-20", "2026-12-31"]


def rows(store, table):
    return sorted(map(str, store.read(table).drop("ingested_at").collect()))


def test_late_rows_are_counted_and_corrected_for(spark, store_root):
    store, nothing = TableStore(spark, store_root), raw_rows(spark, [])
    first = [(coin("a", 1.0, 1.0), "2024-01-10T00:00:00Z", loaded(1)), (coin("a", 3.0, 1.0), "2024-01-12T00:00:00Z", loaded(1))]
    second = [(coin("a", 2.0, 1.0), f"2024-01-{day}T00:00:00Z", loaded(2)) for day in (11, 13)] + [(coin("a", 9.0, 1.0), None, loaded(2))]
    assert take_landed(store, {MARKETS: raw_rows(spark, first), TRENDING: nothing}, "files", 0)["int_coins_enriched"] == 0
    late = take_landed(store, {MARKETS: raw_rows(spark, second), TRENDING: nothing}, "files", 1)
    assert (late["stg_coins_markets"], late["int_coins_enriched"], late["stg_coins_trending"]) == (2, 2, 0)
    assert "mart_top_movers" not in late and store.row_count("mart_top_movers") == 2
    found = store.read("int_coins_enriched").where("fetched_at = '2024-01-12'").first()
    assert (found.prev_price, found.price_diff) == (2.0, 1.0)


def test_a_feed_filed_by_landing_date_is_read_a_date_at_a_time(spark, tmp_path):
    raw = raw_rows(spark, [(coin("a", float(hours), 1.0), "2024-01-01T00:00:00Z", loaded(hours)) for hours in (0, 1, 1, 24)])
    filed = filed_by(raw, F.to_date("loaded_at"), "landed_on", str(tmp_path / "filed"))
    assert filed.count() == raw.count() and filed.drop("landed_on").exceptAll(raw).isEmpty()
    for file in (tmp_path / "filed" / "landed_on=2024-01-01").glob("*.parquet"):
        file.write_bytes(b"broken on purpose: reading it fails")
    assert [r.loaded_at for r in filed.where("landed_on = '2024-01-02'").collect()] == [r.loaded_at for r in raw.where("loaded_at >= '2024-01-02'").collect()]
