"""Marts: the top-movers leaderboard and the trending dashboard table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinpulse.functions.arithmetic import liquidity_ratio
from coinpulse.functions.labels import market_tier, trend_category
from coinpulse.operators.ranking import top_k
from coinpulse.operators.snapshot import latest_snapshot
from coinpulse.plans.enriched import INT_COINS_ENRICHED_SQL, INT_TRENDING_ENRICHED_SQL

TOP_MOVERS_K = 20

TOP_MOVERS_COLUMNS = [
    "coin_id", "symbol", "name", "current_price", "market_cap", "total_volume",
    "price_change_pct_24h", "price_diff", "price_change_pct_since_prev", "market_cap_rank",
    "fetched_at", "ingested_at",
]

# Upsert key of the stored leaderboard.
TOP_MOVERS_KEY = ["coin_id", "fetched_at", "ingested_at"]


def gainers_order(change: str = "price_change_pct_24h") -> list[Column]:
    """Greatest change first; ties by coin id (nulls last), then every other column."""
    rest = [c for c in TOP_MOVERS_COLUMNS if c not in (change, "coin_id")]
    return [F.col(change).desc(), F.col("coin_id").asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in rest]


def mart_top_movers(coins_enriched: DataFrame, k: int = TOP_MOVERS_K) -> DataFrame:
    """The ``k`` greatest provider 24h changes of the latest poll, with ``mover_rank``.

    The ranking is by signed change, so these are gainers; a missing change was
    filled with 0 and outranks every loser.  A coin listed twice in the poll
    can take two places.
    """
    latest = latest_snapshot(coins_enriched.select(*TOP_MOVERS_COLUMNS))
    return top_k(latest, gainers_order(), k, "mover_rank")


TRENDING_COLUMNS = [
    "coin_id", "name", "symbol", "market_cap_rank", "image_thumb", "image_small", "image_large",
    "slug", "rank_position", "current_price_usd", "current_price_btc", "market_cap_usd",
    "total_volume_usd", "market_cap_btc", "total_volume_btc", "sparkline_url", "content_title",
    "content_description", "fetched_at", "ingested_at",
]

KPI_COLUMNS = [
    "total_trending_coins", "avg_rank_position", "avg_trending_price",
    "total_trending_marketcap", "total_trending_volume",
]


def trending_metrics(trending_enriched: DataFrame) -> DataFrame:
    """Adds liquidity ratio, market tier and trend category to each trending row."""
    return trending_enriched.select(
        *TRENDING_COLUMNS,
        liquidity_ratio(F.col("total_volume_usd"), F.col("market_cap_usd")).alias("volume_to_marketcap_ratio"),
        market_tier(F.col("market_cap_rank")).alias("market_tier"),
        trend_category(F.col("rank_position")).alias("trend_category"),
    )


def daily_kpis(rows: DataFrame, date: Column) -> list[Column]:
    """The five trending KPIs of a group of rows."""
    position_mean = (
        F.sum("rank_position").cast("decimal(38,0)") / F.count(F.lit(1)).cast("decimal(38,0)")
    ).cast("decimal(38,6)")
    return [
        F.count_distinct("coin_id").alias("total_trending_coins"),
        position_mean.alias("avg_rank_position"),
        F.avg("current_price_usd").alias("avg_trending_price"),
        F.sum("market_cap_usd").cast("decimal(38,0)").alias("total_trending_marketcap"),
        F.sum("total_volume_usd").cast("decimal(38,0)").alias("total_trending_volume"),
    ]


def daily_trending_summary(trending_enriched: DataFrame) -> DataFrame:
    """One row of KPIs per calendar date of ``fetched_at`` (null dates form one row).

    Distinct coins count each non-null id once; the means and sums count every
    row, repeats included.  Sums skip nulls and are null if all are null.
    """
    dated = trending_enriched.withColumn("trend_date", F.to_date("fetched_at"))
    return dated.groupBy("trend_date").agg(*daily_kpis(dated, F.col("trend_date")))


def attach_daily_summary(detail: DataFrame, summary: DataFrame) -> DataFrame:
    """Left-joins each detail row to its date's KPIs; row count is preserved.

    The summary has one row per calendar date, so it is small; adaptive
    execution broadcasts it after measuring it and keeps a shuffle join with
    skew splitting when it is not.
    """
    keyed = detail.withColumn("__trend_date", F.to_date("fetched_at"))
    kpis = summary.where(F.col("trend_date").isNotNull()).withColumnRenamed("trend_date", "__trend_date")
    return keyed.join(kpis, "__trend_date", "left").drop("__trend_date")


def mart_trending_coins(trending_enriched: DataFrame) -> DataFrame:
    """Each trending row with its metrics and its date's KPIs over the given rows."""
    metrics = trending_metrics(trending_enriched)
    summary = daily_trending_summary(trending_enriched)
    joined = attach_daily_summary(metrics, summary)
    return joined.select(*metrics.columns, *KPI_COLUMNS)


# ---------------------------------------------------------------------------
# DuckDB statements of the marts and the daily summary (without run timestamps).

MART_TOP_MOVERS_SQL = f"""
with c as ({INT_COINS_ENRICHED_SQL}),
latest as (select * from c where fetched_at = (select max(fetched_at) from c))
select * from (
  select coin_id, symbol, name, current_price, market_cap, total_volume, price_change_pct_24h,
    price_diff, price_change_pct_since_prev, market_cap_rank, fetched_at,
    row_number() over (order by price_change_pct_24h desc, coin_id asc nulls last, symbol, name,
      current_price, market_cap, total_volume, price_diff, price_change_pct_since_prev,
      market_cap_rank, fetched_at) as mover_rank
  from latest
) where mover_rank <= 20
"""

DAILY_TRENDING_SUMMARY_SQL = f"""
select cast(fetched_at as date) as trend_date,
  count(distinct coin_id) as total_trending_coins,
  cast(round(avg(rank_position), 6) as decimal(38,6)) as avg_rank_position,
  avg(current_price_usd) as avg_trending_price,
  sum(market_cap_usd) as total_trending_marketcap,
  sum(total_volume_usd) as total_trending_volume
from ({INT_TRENDING_ENRICHED_SQL})
group by 1
"""

MART_TRENDING_COINS_SQL = f"""
with t as ({INT_TRENDING_ENRICHED_SQL}),
s as ({DAILY_TRENDING_SUMMARY_SQL})
select t.*,
  cast(case when t.market_cap_usd > 0 then round(t.total_volume_usd / t.market_cap_usd, 6) else 0 end
    as decimal(38,6)) as volume_to_marketcap_ratio,
  case when t.market_cap_rank between 1 and 10 then 'Top 10'
       when t.market_cap_rank between 11 and 50 then 'Top 50'
       when t.market_cap_rank between 51 and 100 then 'Top 100' else 'Others' end as market_tier,
  case when t.rank_position between 1 and 5 then 'Hot Movers'
       when t.rank_position between 6 and 10 then 'Trending' else 'Lower Trend' end as trend_category,
  s.total_trending_coins, s.avg_rank_position, s.avg_trending_price,
  s.total_trending_marketcap, s.total_trending_volume
from t left join s on cast(t.fetched_at as date) = s.trend_date
"""
