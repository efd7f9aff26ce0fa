"""The enriched tables and marts agree with DuckDB statements over the landed tables."""

import pytest

from coinpulse.plans import enriched, jobs, marts
from tests.compare import assert_same_rows, duck
from tests.conftest import data_dir

CASES = [
    (jobs.stored_int_coins_enriched, enriched.INT_COINS_ENRICHED_SQL),
    (jobs.stored_int_trending_enriched, enriched.INT_TRENDING_ENRICHED_SQL),
    (jobs.stored_int_nfts_enriched, enriched.INT_NFTS_ENRICHED_SQL),
    (jobs.stored_mart_top_movers, marts.MART_TOP_MOVERS_SQL),
    (jobs.stored_mart_trending_coins, marts.MART_TRENDING_COINS_SQL),
    (jobs.daily_trending_summary, marts.DAILY_TRENDING_SUMMARY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_model_matches_sql(spark, folder, job, sql):
    source = data_dir(folder)
    df = job(spark, source)
    if "ingested_at" in df.columns:
        df = df.drop("ingested_at")
    assert_same_rows(df, sql, duck(source))
