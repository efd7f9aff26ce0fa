"""Market reports agree with DuckDB statements over the landed tables."""

import pytest

from coinpulse.plans import jobs, market_reports as mr
from tests.compare import assert_same_rows, duck
from tests.conftest import data_dir

CASES = [
    (jobs.latest_poll_rows, mr.LATEST_POLL_ROWS_SQL),
    (jobs.top_k_movers, mr.TOP_K_MOVERS_SQL),
    (jobs.top_losers_latest, mr.TOP_LOSERS_LATEST_SQL),
    (jobs.top_movers_by_poll_change, mr.TOP_MOVERS_BY_POLL_CHANGE_SQL),
    (jobs.top_movers_every_poll, mr.TOP_MOVERS_EVERY_POLL_SQL),
    (jobs.previous_price, mr.PREVIOUS_PRICE_SQL),
    (jobs.market_breadth_per_poll, mr.MARKET_BREADTH_PER_POLL_SQL),
    (jobs.one_row_per_coin_poll, mr.ONE_ROW_PER_COIN_POLL_SQL),
    (jobs.hourly_price_bars, mr.HOURLY_PRICE_BARS_SQL),
    (jobs.coin_latest_state, mr.COIN_LATEST_STATE_SQL),
    (jobs.daily_market_summary, mr.DAILY_MARKET_SUMMARY_SQL),
    (jobs.trending_vs_market_price, mr.TRENDING_VS_MARKET_PRICE_SQL),
    (jobs.market_rank_changes, mr.MARKET_RANK_CHANGES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_market_report_matches_sql(spark, folder, job, sql):
    source = data_dir(folder)
    assert_same_rows(job(spark, source), sql, duck(source))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_change_quantiles_within_bound(spark, folder):
    """Each approximate quantile is a value whose rank lies within 0.01*n + 1 of ceil(q*n)."""
    import math

    source = data_dir(folder)
    con = duck(source)
    values = {}
    for fetched_at, v in con.sql(
        f"select fetched_at, price_change_pct_24h from ({mr.STG_COINS_MARKETS_SQL}) "
        "where fetched_at is not null and price_change_pct_24h is not null"
    ).fetchall():
        values.setdefault(fetched_at, []).append(v)
    got = jobs.approx_change_quantiles_per_poll(spark, source).collect()
    assert len(got) == len(values)
    for row in got:
        vals = sorted(values[row.fetched_at])
        n = len(vals)
        assert row.n == n
        for q, est in ((0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(vals) if v == est]
            assert positions, "estimate must be one of the values"
            assert min(abs(p - target) for p in positions) <= 0.01 * n + 1
