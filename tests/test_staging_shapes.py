"""Staging of JSON shapes: lists that are empty, null or absent, null elements, loose numbers."""

import datetime as dt

import pytest
from pyspark.errors import SparkRuntimeException

from coinpulse.plans import staging
from coinpulse.sources.raw import ingest_raw
from tests.builders import T1, loaded, raw_rows


def test_markets_fields_and_conversions(spark):
    data = {"id": "alpha", "current_price": "1.5e-3", "market_cap_rank": 12.0, "total_supply": "12",
            "roi": None, "ath_date": "2024-01-01T10:00:00+02:00", "Symbol": "WRONG-CASE",
            "name": "  Ñandú 🚀  ", "last_updated": "2024-01-01T00:00:00.000Z"}
    raw = raw_rows(spark, [(data, "2024-01-01T00:00:00+00:00", loaded(1)), ({}, None, loaded(2))])
    rows = staging.stg_coins_markets(staging.parse_envelope(raw)).collect()
    assert len(rows) == 2
    first = [r for r in rows if r.coin_id == "alpha"][0]
    assert first.current_price == pytest.approx(0.0015)
    assert first.market_cap_rank == 12
    assert first.total_supply == 12.0
    assert first.roi_currency is None and first.roi_pct is None
    assert first.ath_date == dt.datetime(2024, 1, 1, 10, 0)
    assert first.symbol is None
    assert first.name == "  Ñandú 🚀  "
    assert first.fetched_at == dt.datetime(2024, 1, 1)
    untimed = [r for r in rows if r.coin_id is None][0]
    assert untimed.fetched_at is None
    assert len({r.ingested_at for r in rows}) == 1


def test_junk_in_a_number_field_fails(spark):
    raw = raw_rows(spark, [({"id": "a", "current_price": "x"}, T1, loaded(1))])
    with pytest.raises(SparkRuntimeException):
        staging.stg_coins_markets(staging.parse_envelope(raw)).collect()


def test_trending_lists_flatten_independently(spark):
    polls = [
        ({"coins": [{"item": {"id": "a", "score": 0}}, None, {"item": {"id": "a", "score": 0}}],
          "nfts": [], "categories": None}, T1, loaded(1)),
        ({"coins": [], "categories": [{"id": 7, "coins_count": "345"}]}, T1, loaded(2)),
        ({"nfts": [{"id": "n1", "data": {"floor_price": "0.1599 ETH"}}]}, T1, loaded(3)),
    ]
    env = staging.parse_envelope(raw_rows(spark, polls))
    coins = staging.stg_coins_trending(env).collect()
    assert sorted((r.coin_id or "") for r in coins) == ["", "a", "a"]
    cats = staging.stg_trending_categories(env).collect()
    assert [(r.category_id, r.coins_count) for r in cats] == [(7, 345)]
    nfts = staging.stg_trending_nfts(env).collect()
    assert [(r.nft_id, r.floor_price_str) for r in nfts] == [("n1", "0.1599 ETH")]


def test_ingest_sets_aside_unparsable_records(spark):
    # Deliberately broken records, made up for the test.
    rows = [({"id": "a"}, T1, loaded(1)), ("not json", T1, loaded(2)), ("[1, 2]", T1, loaded(3)),
            ('{"id": 1, "id": 2}', T1, loaded(4))]
    clean, quarantined = ingest_raw(raw_rows(spark, rows))
    assert clean.count() == 1
    assert sorted(r.data for r in quarantined.collect()) == sorted(['not json', '[1, 2]', '{"id": 1, "id": 2}'])
