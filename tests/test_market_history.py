"""Reports over the whole price history, against plain Python over the same rows, and on small made-up histories."""

import datetime as dt
from collections import defaultdict
from statistics import covariance, mean, median_low, variance

import pytest
from pyspark.sql import functions as F

from coinpulse.plans import jobs, market_reports, price_history, staging
from coinpulse.sources.store import TableStore
from tests.builders import coin, loaded, raw_rows
from tests.conftest import data_dir

FOLDERS = ["sf0.01", "odd"]


def same(got, want):
    assert got.keys() == want.keys()
    for key, row in want.items():
        for a, b in zip(got[key], row, strict=True):
            assert (a == pytest.approx(b, rel=1e-6, abs=1e-6)) if isinstance(b, float) else a == b, (key, got[key], row)


@pytest.fixture(scope="module", params=FOLDERS)
def history(request, spark):
    """The folder, its reduced market rows and the times of its full polls."""
    envelopes = jobs._market_history(spark, data_dir(request.param))
    stg = staging.stg_coins_markets(envelopes)
    full = {r[0] for r in market_reports.full_poll_times(envelopes).collect()}
    return data_dir(request.param), stg, full


def test_risk_equals_plain_python(spark, history):
    folder, stg, _ = history
    closes = defaultdict(dict)
    for r in market_reports.one_row_per_coin_poll(stg).where("current_price > 0 and market_cap > 0").orderBy("fetched_at").collect():
        closes[r.coin_id][r.fetched_at.date()] = r.current_price
    index = {r.index_date: r.return_pct for r in price_history.market_index_daily(stg).collect()}
    dates, want = sorted(index), {}
    for name, prices in closes.items():
        worst, days = (0.0, None, None), sorted(prices)
        for j, low in enumerate(days):
            for high in days[:j]:
                fall = (prices[high] - prices[low]) / prices[high] * 100
                worst = max(worst, (fall, high, low), key=lambda w: w[0])
        pairs = [((prices[d] - prices[p]) / prices[p] * 100, index[d]) for p, d in zip(dates, dates[1:]) if p in prices and d in prices]
        moved = len(pairs) > 1 and variance([m for _, m in pairs]) > 0
        beta = covariance(*zip(*pairs)) / variance([m for _, m in pairs]) if moved else None
        want[name] = (len(prices), *worst, beta)
    same({r.coin_id: r[1:] for r in jobs.coin_risk_report(spark, folder).collect()}, want)


def test_tier_moves_equal_plain_python(spark, history, store_root):
    folder, stg, full = history
    tiers, want = defaultdict(dict), defaultdict(int)
    for r in market_reports.one_row_per_coin_poll_with_rank(stg).where("market_cap_rank is not null").orderBy("fetched_at").collect():
        if r.fetched_at in full:
            rank = r.market_cap_rank
            tiers[r.coin_id][r.fetched_at.date()] = "Others" if rank < 1 or rank > 100 else "Top 10" if rank <= 10 else "Top 50" if rank <= 50 else "Top 100"
    for days in tiers.values():
        for before, day in zip(sorted(days), sorted(days)[1:]):
            want[day, days[before], days[day]] += 1
    got = jobs.market_tier_migration(spark, folder, store_root).collect()
    assert {(r.poll_date, r.from_tier, r.to_tier): r.coins for r in got} == want
    assert TableStore(spark, store_root).read("market_rank_changes").count() > 0


def test_backtest_equals_plain_python(spark, history):
    folder, stg, full = history
    rows = market_reports.one_row_per_coin_poll(stg).where("current_price > 0").orderBy("fetched_at").collect()
    trades, prices = {}, defaultdict(list)
    for r in rows:
        prices[r.coin_id].append((r.fetched_at, r.current_price))
        if r.fetched_at in full:
            trades[r.fetched_at.date()] = r.fetched_at
    want, levels, days = {}, [100.0, 100.0], sorted(trades)
    for day, after in zip(days, days[1:]):
        bought = sorted((-(r.price_change_pct_24h or 0.0), r.coin_id, r.current_price) for r in rows if r.fetched_at == trades[day])
        gains = [(([p for t, p in prices[c] if t <= trades[after]][-1]) - paid) / paid * 100 for _, c, paid in bought]
        returns = mean(gains[:20]), mean(gains)
        levels = [level * (1 + r / 100) for level, r in zip(levels, returns)]
        want[day] = (min(20, len(gains)), *returns, *levels)
    same({r.trade_date: r[1:] for r in jobs.movers_backtest(spark, folder).collect()}, want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_price_impact_equals_plain_python(spark, folder):
    folder = data_dir(folder)
    stg, prices = jobs.stg_coins_markets(spark, folder), defaultdict(list)
    for r in stg.where("coin_id is not null and fetched_at is not null and current_price is not null").collect():
        prices[r.coin_id].append((r.fetched_at, r.last_updated or dt.datetime.min, r.current_price))
    end, day, want = stg.agg(F.max("fetched_at")).first()[0], dt.timedelta(days=1), {}
    for r in jobs.trending_streaks(spark, folder).collect():
        at = [max((p for p in prices[r.coin_id] if p[0] <= t), default=(None,))[-1] for t in (r.started_at - day, r.started_at, r.started_at + day)]
        at[2] = at[2] if r.started_at + day <= end else None
        changes = [(b - a) / a * 100 if a and b is not None else None for a, b in zip(at, at[1:])]
        want[r.coin_id, r.started_at] = (r.polls, *at, *changes)
    same({(r.coin_id, r.started_at): r[2:] for r in jobs.trending_price_impact(spark, folder).collect()}, want)


def test_poll_gaps_against_the_usual_interval(spark):
    seconds = {"a": [0, 60, 60, 120, 180, 270, 330, 480.5, 540], "b": [0, 10, 40], "once": [5]}
    rows = []
    for name, times in seconds.items():
        for s in times:
            at = (dt.datetime(2024, 1, 1, 23, 58) + dt.timedelta(seconds=s)).isoformat() + "Z"
            rows.append((coin(name, 1.0, 1.0), at, loaded(1), name))
    rows.append((coin("a", 1.0, 1.0), "2024-01-09T00:00:00Z", loaded(1), None))  # a full poll
    raw = raw_rows(spark, [r[:3] for r in rows]).toPandas()
    raw["meta"] = [m if r[3] is None else m[:-1] + f', "ids": "{r[3]}"}}' for m, r in zip(raw["meta"], rows)]
    got = market_reports.watchlist_poll_gaps(spark.createDataFrame(raw)).collect()
    want = []
    for name, times in seconds.items():
        times = sorted(set(times))
        gaps = [b - a for a, b in zip(times, times[1:])]
        want += [(name, float(g), int(g / median_low(gaps) + 0.5) - 1) for g in gaps if int(g / median_low(gaps) + 0.5) > 1]
    assert sorted((r.coin_id, r.gap_seconds, r.missed_polls) for r in got) == sorted(want) != []


def test_forecast_is_better_than_chance_on_unseen_days(spark, store_root):
    rows = jobs.trending_forecast(spark, data_dir("sf0.01"), store_root).collect()
    assert all(0 <= r.probability <= 1 for r in rows) and len({(r.coin_id, r.poll_date) for r in rows}) == len(rows)
    last = max(r.poll_date for r in rows)
    assert all((r.trended is None) == (r.poll_date == last) for r in rows)
    assert TableStore(spark, store_root).read("trending_forecast_score").first()[0] > 0.6
    assert jobs.trending_forecast(spark, data_dir("odd")).count() > 0
