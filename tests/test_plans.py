"""Physical plans keep the shapes the jobs rely on at scale."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from coinpulse.plans import jobs, marts, staging
from coinpulse.sources.raw import MARKETS, landed_before, read_raw
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

# Every table and report job that should run without Python in its plan.
JVM_ONLY = [
    jobs.stg_coins_markets, jobs.stg_coins_trending, jobs.stg_trending_nfts, jobs.stg_trending_categories,
    jobs.int_coins_enriched, jobs.int_trending_enriched, jobs.int_nfts_enriched,
    jobs.mart_top_movers, jobs.mart_trending_coins,
    jobs.latest_poll_rows, jobs.top_k_movers, jobs.top_losers_latest, jobs.top_movers_by_poll_change,
    jobs.top_movers_every_poll, jobs.previous_price, jobs.market_breadth_per_poll,
    jobs.one_row_per_coin_poll, jobs.hourly_price_bars, jobs.coin_latest_state, jobs.daily_market_summary,
    jobs.market_rank_changes, jobs.trending_vs_market_price, jobs.approx_change_quantiles_per_poll,
    jobs.daily_trending_summary, jobs.trending_streaks, jobs.coin_trending_frequency,
    jobs.coin_cotrending_pairs, jobs.category_trending_daily, jobs.nft_floor_changes, jobs.nft_daily_activity,
    jobs.approx_daily_distinct_trending_coins, jobs.poll_health_daily, jobs.payload_key_drift,
    jobs.feed_freshness, jobs.late_arrival_report, jobs.raw_repeat_report, jobs.poll_completeness,
    jobs.staging_not_null_report,
]


def plan_text(df, mode="formatted"):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


@pytest.mark.parametrize("job", JVM_ONLY, ids=[j.__name__ for j in JVM_ONLY])
def test_no_python_in_plan(spark, job):
    text = plan_text(job(spark, data_dir("sf0.001")))
    assert not [n for n in PYTHON_NODES if n in text]


def test_staging_reads_only_payload_and_meta(spark):
    text = plan_text(jobs.stg_coins_markets(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<data:string,meta:string>" in text


def test_leaderboard_is_a_global_top_k(spark):
    text = plan_text(jobs.mart_top_movers(spark, data_dir("sf0.001")))
    assert "TakeOrderedAndProject" in text


def test_per_poll_top_k_limits_before_the_shuffle(spark):
    text = plan_text(jobs.top_movers_every_poll(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in text


def test_landing_cut_reaches_the_scan(spark):
    raw = landed_before(read_raw(spark, data_dir("sf0.001"), MARKETS), "2026-02-10T00:00:00+00:00")
    text = plan_text(staging.parse_envelope(raw))
    assert "LessThan(loaded_at," in text


def test_daily_summary_join_keeps_every_row(spark):
    # The summary side is one row per day; adaptive execution may broadcast it
    # after measuring it, but the join itself stays a left equi-join.
    detail = jobs.int_trending_enriched(spark, data_dir("sf0.001"))
    joined = marts.mart_trending_coins(detail)
    assert joined.count() == detail.count()
    assert "LeftOuter" in plan_text(joined, "simple") or "LeftOuter" in plan_text(joined)
    assert joined.where(F.col("fetched_at").isNotNull() & F.col("total_trending_coins").isNull()).count() == 0


def _hash_exchanges(text):
    """(input line, arguments line) of every hash-partitioned Exchange in a formatted plan."""
    blocks = text.split("\n\n")
    found = []
    for block in blocks:
        lines = block.strip().splitlines()
        if not lines or not lines[0].split(" ", 1)[-1].startswith("Exchange"):
            continue
        inputs = next((line for line in lines if line.startswith("Input")), "")
        arguments = next((line for line in lines if line.startswith("Arguments")), "")
        if "hashpartitioning" in arguments:
            found.append((inputs, arguments))
    return found


@pytest.mark.parametrize("job", [jobs.raw_repeat_report, jobs.poll_completeness],
                         ids=["raw_repeat_report", "poll_completeness"])
def test_record_counts_never_hash_shuffle_json_text(spark, job):
    exchanges = _hash_exchanges(plan_text(job(spark, data_dir("sf0.001"))))
    assert exchanges
    assert not [e for e in exchanges if "data#" in e[0] or "meta#" in e[0]]
