"""The market index and coin volatility: equal to SQL over the landed tables, and right on small made-up histories."""

import datetime as dt

import pytest

from coinpulse.plans import jobs, price_history, staging
from tests.builders import coin, loaded, raw_rows
from tests.compare import assert_same_rows, duck
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (jobs.market_index_daily, price_history.MARKET_INDEX_DAILY_SQL),
    (jobs.coin_volatility_daily, price_history.COIN_VOLATILITY_DAILY_SQL),
], ids=["index", "volatility"])
def test_matches_sql(spark, folder, job, sql):
    assert_same_rows(job(spark, data_dir(folder)), sql, duck(data_dir(folder)))


def staged(spark, polls):
    """Staged rows of (coin, price, cap, day, hour)."""
    rows = [(coin(c, price, 0.0, market_cap=cap), f"2024-01-{day:02}T{hour:02}:00:00Z", loaded(1)) for c, price, cap, day, hour in polls]
    return staging.stg_coins_markets(staging.parse_envelope(raw_rows(spark, rows)))


def test_listings_and_delistings_do_not_move_the_index(spark):
    polls = [
        ("a", 5.0, 1.0, 1, 1), ("a", 10.0, 300.0, 1, 9), ("b", 10.0, 100.0, 1, 9), ("zero", 0.0, 9.0, 1, 9),
        ("a", 11.0, 500.0, 2, 9), ("b", 14.0, 500.0, 2, 9), ("new", 1.0, 1e9, 2, 9),  # 10% and 40%, weighted 3 to 1
        ("other", 3.0, 5.0, 5, 9),  # nobody from the date before
        ("other", 6.0, 5.0, 6, 9), ("a", 1.0, 1e9, 6, 9),
    ]
    found = price_history.market_index_daily(staged(spark, polls + polls[:3])).orderBy("index_date").collect()
    assert [(r.index_date.day, r.members) for r in found] == [(1, 0), (2, 2), (5, 0), (6, 1)]
    assert [r.return_pct for r in found] == [None, pytest.approx(17.5), None, pytest.approx(100.0)]
    assert [r.index_level for r in found] == pytest.approx([100.0, 117.5, 117.5, 235.0])


def test_returns_cross_midnight_and_gaps(spark):
    polls = [("a", 100.0, 1.0, 1, 23), ("a", 110.0, 1.0, 2, 1), ("a", None, 1.0, 2, 2), ("a", 99.0, 1.0, 2, 3), ("a", 198.0, 1.0, 9, 1), ("b", 1.0, 1.0, 1, 1)]
    found = {r.poll_date: (r.returns, r.volatility_pct) for r in price_history.coin_volatility_daily(staged(spark, polls)).collect()}
    assert found == {dt.date(2024, 1, 2): (2, pytest.approx(200**0.5)), dt.date(2024, 1, 9): (1, None)}
