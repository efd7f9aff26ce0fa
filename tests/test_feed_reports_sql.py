"""Feed and poller reports agree with DuckDB statements over the landed tables."""

import pytest

from coinpulse.plans import feed_reports as fr
from coinpulse.plans import jobs
from coinpulse.plans import marts
from tests.compare import assert_same_rows, duck
from tests.conftest import data_dir

CASES = [
    (jobs.poll_health_daily, fr.POLL_HEALTH_DAILY_SQL),
    (jobs.payload_key_drift, fr.PAYLOAD_KEY_DRIFT_SQL),
    (jobs.feed_freshness, fr.FEED_FRESHNESS_SQL),
    (jobs.late_arrival_report, fr.LATE_ARRIVAL_REPORT_SQL),
    (jobs.raw_repeat_report, fr.RAW_REPEAT_REPORT_SQL),
    (jobs.poll_completeness, fr.POLL_COMPLETENESS_SQL),
    (jobs.staging_not_null_report, fr.STAGING_NOT_NULL_REPORT_SQL),
    (jobs.quarantine_market_rows, fr.QUARANTINE_MARKET_ROWS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_feed_report_matches_sql(spark, folder, job, sql):
    source = data_dir(folder)
    df = job(spark, source)
    cols = [c for c in df.columns if c != "passed"]
    assert_same_rows(df, sql, duck(source), columns=cols)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_within_five_percent(spark, folder):
    source = data_dir(folder)
    exact = {r[0]: r[1] for r in duck(source).sql(
        f"select trend_date, total_trending_coins from ({marts.DAILY_TRENDING_SUMMARY_SQL}) where trend_date is not null"
    ).fetchall()}
    est = {r.trend_date: r.est_coins for r in jobs.approx_daily_distinct_trending_coins(spark, source).collect()}
    assert est.keys() == exact.keys()
    for day, n in exact.items():
        assert int(n * 0.95) <= est[day] <= -(-n * 105 // 100)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_market_quarantine_splits_every_staged_row(spark, folder):
    source = data_dir(folder)
    staged = jobs.stg_coins_markets(spark, source)
    clean, quarantined = fr.split_market_quarantine(staged)
    assert clean.columns == staged.columns
    assert clean.count() + quarantined.count() == staged.count()
    assert clean.where(" or ".join(f"{c} is null" for c in fr.MARKET_QUARANTINE_COLUMNS)).count() == 0


def test_not_null_report_over_stored_tables_changes_nothing(spark, store_root):
    from coinpulse.plans.incremental import refresh_all
    from coinpulse.sources.raw import MARKETS, TRENDING, read_raw
    from coinpulse.sources.store import TableStore

    source = data_dir("odd")
    store = TableStore(spark, store_root)
    refresh_all(store, read_raw(spark, source, MARKETS), read_raw(spark, source, TRENDING), full=True)
    files_before = _files(store_root)
    stored = fr.stored_not_null_report(store)
    assert_same_rows(stored, fr.STAGING_NOT_NULL_REPORT_SQL, duck(source))
    assert _files(store_root) == files_before


def _files(root):
    import os

    return sorted(
        (os.path.join(d, f), os.path.getsize(os.path.join(d, f)))
        for d, _, names in os.walk(root) for f in names
    )


def test_not_null_report_over_an_empty_store_is_empty(spark, store_root):
    from coinpulse.sources.store import TableStore

    report = fr.stored_not_null_report(TableStore(spark, store_root))
    assert report.count() == 0
    assert report.columns == ["table_name", "column_name", "failures", "passed"]
