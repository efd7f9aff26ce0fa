"""Models on made-up market histories whose answer is known, and held-out accuracy."""

import datetime as dt
import math

from coinpulse.plans import models, staging
from tests.builders import coin, raw_rows


def _stg(spark, rows):
    return staging.stg_coins_markets(staging.parse_envelope(raw_rows(spark, rows)))


def _iso(t):
    return t.strftime("%Y-%m-%dT%H:%M:%SZ")


def test_return_clusters_group_coins_that_move_together(spark):
    # Made-up prices: "up" coins rise on even days and fall on odd ones, "down" coins do the opposite.
    start = dt.datetime(2024, 1, 1, 23)
    rows = []
    for name, sign, scale in [("up1", 1, 1.0), ("up2", 1, 3.0), ("up3", 1, 0.5),
                              ("dn1", -1, 1.0), ("dn2", -1, 2.0), ("dn3", -1, 0.7)]:
        price = 100.0
        for day in range(20):
            move = 0.05 * scale * (1 if day % 2 == 0 else -1) * sign
            price *= 1 + move
            t = start + dt.timedelta(days=day)
            rows.append((coin(name, price, 0.0, _iso(t)), _iso(t), t))
    got = {r.coin_id: r.cluster for r in models.coin_return_clusters(_stg(spark, rows), k=2).collect()}
    assert len(got) == 6
    assert got["up1"] == got["up2"] == got["up3"]
    assert got["dn1"] == got["dn2"] == got["dn3"]
    assert got["up1"] != got["dn1"]


def test_direction_model_beats_chance_on_held_out_polls(spark):
    # Made-up history in which a coin's next move follows the sign of its reported 24h change.
    start = dt.datetime(2024, 1, 1)
    rows = []
    for c in range(8):
        price = 50.0 + c
        for step in range(60):
            signal = 1 if math.sin(step * 1.7 + c) > 0 else -1
            t = start + dt.timedelta(hours=step)
            rows.append((coin(f"c{c}", price, 5.0 * signal, _iso(t)), _iso(t), t))
            price *= 1 + 0.01 * signal
    scored = models.price_direction_model(_stg(spark, rows)).collect()
    assert scored
    assert {r.coin_id for r in scored if r.rose is None} == {f"c{c}" for c in range(8)}  # the newest polls
    known = [r for r in scored if r.rose is not None]
    accuracy = sum(r.rose == r.predicted_rise for r in known) / len(known)
    assert accuracy >= 0.9
    assert all(0.0 <= r.p_rise <= 1.0 for r in scored)


def test_direction_model_scores_after_observed_writes(spark):
    # Table commits record metrics with observe(), which gives the session state
    # that cannot be serialised; scoring must not depend on shipping the session.
    from pyspark.sql import Observation
    from pyspark.sql import functions as F

    seen = Observation("before_scoring")
    spark.range(10).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get["n"] == 10
    start = dt.datetime(2024, 1, 1)
    rows = []
    for c in range(4):
        price = 20.0 + c
        for step in range(30):
            signal = 1 if (step + c) % 3 else -1
            t = start + dt.timedelta(hours=step)
            rows.append((coin(f"o{c}", price, 2.0 * signal, _iso(t)), _iso(t), t))
            price *= 1 + 0.02 * signal
    scored = models.price_direction_model(_stg(spark, rows)).collect()
    assert scored and all(r.predicted_rise == int(r.p_rise > 0.5) for r in scored)
