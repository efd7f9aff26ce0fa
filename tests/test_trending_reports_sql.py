"""Trending reports agree with DuckDB statements over the landed tables."""

import pytest

from coinpulse.plans import jobs, trending_reports as tr
from tests.compare import assert_same_rows, duck
from tests.conftest import data_dir

CASES = [
    (jobs.market_tier, tr.MARKET_TIER_SQL),
    (jobs.trend_category, tr.TREND_CATEGORY_SQL),
    (jobs.liquidity_ratio, tr.LIQUIDITY_RATIO_SQL),
    (jobs.attach_daily_summary, tr.ATTACH_DAILY_SUMMARY_SQL),
    (jobs.parse_money_lenient, tr.PARSE_MONEY_LENIENT_SQL),
    (jobs.parse_money_strict, tr.PARSE_MONEY_STRICT_SQL),
    (jobs.flatten_trending_lists, tr.FLATTEN_TRENDING_LISTS_SQL),
    (jobs.coin_trending_frequency, tr.COIN_TRENDING_FREQUENCY_SQL),
    (jobs.coin_cotrending_pairs, tr.COIN_COTRENDING_PAIRS_SQL),
    (jobs.category_trending_daily, tr.CATEGORY_TRENDING_DAILY_SQL),
    (jobs.nft_floor_changes, tr.NFT_FLOOR_CHANGES_SQL),
    (jobs.nft_daily_activity, tr.NFT_DAILY_ACTIVITY_SQL),
    (jobs.trending_streaks, tr.TRENDING_STREAKS_SQL),
    (jobs.co_trending_components, tr.CO_TRENDING_COMPONENTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_trending_report_matches_sql(spark, folder, job, sql):
    source = data_dir(folder)
    assert_same_rows(job(spark, source), sql, duck(source))
