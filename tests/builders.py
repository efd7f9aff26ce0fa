"""Small landed feeds built in the tests; every payload here is made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from coinpulse.sources.raw import RAW_SCHEMA

T1 = "2024-01-01T00:00:00Z"
T2 = "2024-01-01T12:00:00Z"
T3 = "2024-01-02T00:00:00Z"


def loaded(hours: float) -> dt.datetime:
    return dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=hours)


def raw_rows(spark, rows):
    """``rows`` of (data, fetched_at text or None, loaded_at); dicts become JSON text."""
    out = []
    for data, fetched_at, loaded_at in rows:
        meta = {"request_id": 1, "endpoint": "test"}
        if fetched_at is not None:
            meta["fetched_at"] = fetched_at
        text = data if isinstance(data, str) else json.dumps(data)
        out.append((text, json.dumps(meta), loaded_at))
    return spark.createDataFrame(out, RAW_SCHEMA)


def coin(coin_id, price, change, last_updated="2024-01-01T00:00:00Z", **extra):
    payload = {"id": coin_id, "symbol": coin_id[:3] if coin_id else None, "name": coin_id,
               "current_price": price, "price_change_percentage_24h": change, "market_cap": 1000.0,
               "market_cap_rank": 1, "total_volume": 10.0, "last_updated": last_updated}
    payload.update(extra)
    return payload


def trending_coin(coin_id, score, rank, price, cap, volume):
    return {"item": {"id": coin_id, "score": score, "market_cap_rank": rank,
                     "data": {"price": price, "market_cap": cap, "total_volume": volume}}}
