"""The staged tables agree with independent DuckDB statements over the landed tables."""

import pytest

from coinpulse.plans import jobs, staging
from tests.compare import assert_same_rows, duck
from tests.conftest import data_dir

CASES = [
    (jobs.stored_stg_coins_markets, staging.STG_COINS_MARKETS_SQL),
    (jobs.stored_stg_coins_trending, staging.STG_COINS_TRENDING_SQL),
    (jobs.stored_stg_trending_nfts, staging.STG_TRENDING_NFTS_SQL),
    (jobs.stored_stg_trending_categories, staging.STG_TRENDING_CATEGORIES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_staging_matches_sql(spark, folder, job, sql):
    source = data_dir(folder)
    df = job(spark, source).drop("ingested_at")
    assert_same_rows(df, sql, duck(source))
