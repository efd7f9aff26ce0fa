"""Reports over the trending feed: labels, KPIs, streaks, pairs, NFT and category activity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinpulse.functions.arithmetic import liquidity_ratio as ratio
from coinpulse.functions.labels import market_tier as tier
from coinpulse.functions.labels import trend_category as category
from coinpulse.functions.money import money_is_unparsable, parse_amount_lenient
from coinpulse.operators.flatten import list_elements
from coinpulse.operators.sequence import consecutive_runs, number_by_time, previous_value
from coinpulse.plans.enriched import INT_NFTS_ENRICHED_SQL, INT_TRENDING_ENRICHED_SQL
from coinpulse.plans.marts import DAILY_TRENDING_SUMMARY_SQL
from coinpulse.plans.staging import (
    STG_COINS_TRENDING_SQL,
    STG_TRENDING_CATEGORIES_SQL,
    STG_TRENDING_NFTS_SQL,
    TRENDING_ELEMENTS_SQL,
)

TRENDING_LIST_NAMES = ["coins", "nfts", "categories"]


def market_tier(trending_enriched: DataFrame) -> DataFrame:
    return trending_enriched.select(
        "coin_id", "market_cap_rank", "fetched_at", tier(F.col("market_cap_rank")).alias("market_tier")
    )


def trend_category(trending_enriched: DataFrame) -> DataFrame:
    return trending_enriched.select(
        "coin_id", "rank_position", "fetched_at", category(F.col("rank_position")).alias("trend_category")
    )


def liquidity_ratio(trending_enriched: DataFrame) -> DataFrame:
    return trending_enriched.select(
        "coin_id", "fetched_at", "market_cap_usd", "total_volume_usd",
        ratio(F.col("total_volume_usd"), F.col("market_cap_usd")).alias("volume_to_marketcap_ratio"),
    )


def parse_money_lenient(trending_stg: DataFrame) -> DataFrame:
    """One row per trending coin row and money field, with the leniently parsed amount."""
    fields = F.explode(F.array(
        F.struct(F.lit("market_cap").alias("field"), F.col("market_cap_str").alias("raw_text")),
        F.struct(F.lit("total_volume").alias("field"), F.col("total_volume_str").alias("raw_text")),
    )).alias("f")
    return trending_stg.select("coin_id", "fetched_at", fields).select(
        "coin_id", "fetched_at", "f.field", "f.raw_text",
        parse_amount_lenient(F.col("f.raw_text")).alias("amount"),
    )


NFT_MONEY_FIELDS = [
    ("floor_price", "floor_price_str"),
    ("h24_volume", "h24_volume"),
    ("h24_average_sale_price", "h24_avg_sale_price"),
]


def nft_money_fields(nft_stg: DataFrame) -> DataFrame:
    """One row per NFT row and money field: ``(nft_id, fetched_at, field, raw_text)``."""
    fields = F.explode(F.array(*[
        F.struct(F.lit(name).alias("field"), F.col(col).alias("raw_text")) for name, col in NFT_MONEY_FIELDS
    ])).alias("f")
    return nft_stg.select("nft_id", "fetched_at", fields).select("nft_id", "fetched_at", "f.field", "f.raw_text")


def nft_money_is_bad() -> Column:
    """True for NFT rows with any money text that is not a number after stripping."""
    bad = None
    for _, col in NFT_MONEY_FIELDS:
        cond = money_is_unparsable(F.col(col))
        bad = cond if bad is None else bad | cond
    return bad


def flatten_trending_lists(envelopes: DataFrame) -> DataFrame:
    """Per raw trending row and list: elements flattening yields and JSON-null elements among them."""
    lists = F.explode(F.array(*[
        F.struct(F.lit(name).alias("list_name"), list_elements(F.col("v"), name).alias("items"))
        for name in TRENDING_LIST_NAMES
    ])).alias("l")
    return envelopes.select("fetched_at", "loaded_at", lists).select(
        "fetched_at", "loaded_at", F.col("l.list_name").alias("list_name"),
        F.coalesce(F.size("l.items"), F.lit(0)).cast("bigint").alias("elements"),
        F.coalesce(F.size(F.filter("l.items", lambda e: F.is_variant_null(e))), F.lit(0)).cast("bigint").alias("null_elements"),
    )


def poll_listings(trending_stg: DataFrame) -> DataFrame:
    """Distinct (poll, coin) listings with the coin's best score in that poll."""
    return (
        trending_stg.where(F.col("coin_id").isNotNull() & F.col("fetched_at").isNotNull())
        .groupBy("fetched_at", "coin_id")
        .agg(F.min("score").alias("best_score"))
    )


def trending_streaks(trending_stg: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Runs of consecutive trending polls in which each coin stayed listed.

    Polls are numbered once over the distinct poll times (within each day,
    offset by the polls of earlier days); each coin's listed poll numbers are
    then cut into runs with the gaps-and-islands trick.
    """
    polls = envelopes.where(F.col("fetched_at").isNotNull()).select("fetched_at").distinct()
    numbered = number_by_time(polls, "fetched_at", "poll_no")
    listed = poll_listings(trending_stg).join(numbered, ["fetched_at"])
    runs = consecutive_runs(listed, ["coin_id"], "poll_no", "run_id")
    return runs.groupBy("coin_id", "run_id").agg(
        F.min("fetched_at").alias("started_at"),
        F.max("fetched_at").alias("ended_at"),
        F.count(F.lit(1)).alias("polls"),
        (F.min("best_score") + 1).alias("best_position"),
    ).drop("run_id")


def coin_trending_frequency(trending_enriched: DataFrame) -> DataFrame:
    """How often, how high and over what span each coin trended."""
    return (
        trending_enriched.where(F.col("coin_id").isNotNull())
        .groupBy("coin_id")
        .agg(
            F.count_distinct("fetched_at").alias("polls_listed"),
            F.count(F.lit(1)).alias("appearances"),
            F.min("rank_position").alias("best_position"),
            F.avg("rank_position").alias("avg_position"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            F.avg((F.col("rank_position") <= 5).cast("double")).alias("hot_share"),
        )
    )


def coin_cotrending_pairs(trending_stg: DataFrame) -> DataFrame:
    """How many polls list each unordered pair of distinct coins together.

    A self-join of the distinct (poll, coin) listings on the poll; pairs per
    poll are bounded by the length of one trending list, and repeats were
    removed before the join.
    """
    listed = poll_listings(trending_stg).select("fetched_at", "coin_id")
    a = listed.select("fetched_at", F.col("coin_id").alias("coin_a"))
    b = listed.select("fetched_at", F.col("coin_id").alias("coin_b"))
    return (
        a.join(b, "fetched_at")
        .where(F.col("coin_a") < F.col("coin_b"))
        .groupBy("coin_a", "coin_b")
        .agg(F.count(F.lit(1)).alias("shared_polls"))
    )


def category_trending_daily(categories_stg: DataFrame) -> DataFrame:
    """Per day and category: appearances, polls, mean 1h cap change, latest cap and usual name."""
    rows = categories_stg.where(
        F.col("fetched_at").isNotNull() & F.col("category_id").isNotNull()
    ).withColumn("poll_date", F.to_date("fetched_at"))
    stats = rows.groupBy("poll_date", "category_id").agg(
        F.count(F.lit(1)).alias("appearances"),
        F.count_distinct("fetched_at").alias("polls"),
        F.avg("market_cap_1h_change").alias("avg_cap_1h_change"),
        F.max_by("market_cap_usd", F.struct("fetched_at", "market_cap_usd")).alias("last_market_cap_usd"),
    )
    names = (
        rows.where(F.col("name").isNotNull())
        .groupBy("poll_date", "category_id", "name")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("poll_date", "category_id")
        .agg(F.min_by("name", F.struct(-F.col("n"), F.col("name"))).alias("name"))
    )
    return stats.join(names, ["poll_date", "category_id"], "left").select(
        "poll_date", "category_id", "name", "appearances", "polls", "avg_cap_1h_change", "last_market_cap_usd"
    )


def nft_floor_changes(nft_stg: DataFrame) -> DataFrame:
    """Change in each NFT collection's native floor price between consecutive appearances."""
    rows = (
        nft_stg.drop("ingested_at").dropDuplicates()
        .where(F.col("nft_id").isNotNull() & F.col("fetched_at").isNotNull())
    )
    with_prev = previous_value(rows, ["nft_id"], ["fetched_at", "floor_price_native"], "floor_price_native", "prev_floor")
    change = F.col("floor_price_native") - F.col("prev_floor")
    pct = F.when(F.col("prev_floor") != 0, change / F.col("prev_floor") * 100)
    return with_prev.select(
        "nft_id", "fetched_at", "floor_price_native", "prev_floor",
        change.alias("floor_change"), pct.alias("floor_change_pct"),
    )


def nft_daily_activity(nfts_enriched: DataFrame) -> DataFrame:
    """Per day and native currency: collections, appearances, summed 24h volume, top floor."""
    return (
        nfts_enriched.where(F.col("fetched_at").isNotNull())
        .groupBy(F.to_date("fetched_at").alias("poll_date"), "native_currency")
        .agg(
            F.count_distinct("nft_id").alias("collections"),
            F.count(F.lit(1)).alias("appearances"),
            F.sum("h24_volume_usd").cast("decimal(38,0)").alias("total_h24_volume"),
            F.max("floor_price_native").alias("max_floor_native"),
        )
    )


def approx_daily_distinct_trending_coins(trending_enriched: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct trending coins per day from a fixed-size HyperLogLog++ sketch per day."""
    return (
        trending_enriched.where(F.col("fetched_at").isNotNull())
        .groupBy(F.to_date("fetched_at").alias("trend_date"))
        .agg(F.approx_count_distinct("coin_id", rsd).alias("est_coins"))
    )


def co_listing_links(trending_stg: DataFrame, min_shared: int) -> DataFrame:
    """Edges ``(src, dst)`` in both directions between coins listed together in ``min_shared``+ polls."""
    pairs = coin_cotrending_pairs(trending_stg).where(F.col("shared_polls") >= min_shared)
    return pairs.select(F.col("coin_a").alias("src"), F.col("coin_b").alias("dst")).unionByName(
        pairs.select(F.col("coin_b").alias("src"), F.col("coin_a").alias("dst"))
    )


# ---------------------------------------------------------------------------
# DuckDB statements of the trending reports over views named as the landed tables.

_TRENDING = f"({INT_TRENDING_ENRICHED_SQL})"
_COINS = f"({STG_COINS_TRENDING_SQL})"

MARKET_TIER_SQL = f"""
select coin_id, market_cap_rank, fetched_at,
  case when market_cap_rank between 1 and 10 then 'Top 10'
       when market_cap_rank between 11 and 50 then 'Top 50'
       when market_cap_rank between 51 and 100 then 'Top 100' else 'Others' end as market_tier
from {_TRENDING}
"""

TREND_CATEGORY_SQL = f"""
select coin_id, rank_position, fetched_at,
  case when rank_position between 1 and 5 then 'Hot Movers'
       when rank_position between 6 and 10 then 'Trending' else 'Lower Trend' end as trend_category
from {_TRENDING}
"""

LIQUIDITY_RATIO_SQL = f"""
select coin_id, fetched_at, market_cap_usd, total_volume_usd,
  cast(case when market_cap_usd > 0 then round(total_volume_usd / market_cap_usd, 6) else 0 end
    as decimal(38,6)) as volume_to_marketcap_ratio
from {_TRENDING}
"""

ATTACH_DAILY_SUMMARY_SQL = f"""
select t.coin_id, t.fetched_at, t.rank_position, s.total_trending_coins, s.avg_rank_position,
  s.avg_trending_price, s.total_trending_marketcap, s.total_trending_volume
from {_TRENDING} t left join ({DAILY_TRENDING_SUMMARY_SQL}) s on cast(t.fetched_at as date) = s.trend_date
"""

PARSE_MONEY_LENIENT_SQL = f"""
select coin_id, fetched_at, 'market_cap' as field, market_cap_str as raw_text,
  try_cast(regexp_replace(market_cap_str, '[^0-9.]', '', 'g') as decimal(38,0)) as amount
from {_COINS}
union all
select coin_id, fetched_at, 'total_volume' as field, total_volume_str as raw_text,
  try_cast(regexp_replace(total_volume_str, '[^0-9.]', '', 'g') as decimal(38,0)) as amount
from {_COINS}
"""

PARSE_MONEY_STRICT_SQL = f"""
with n as ({STG_TRENDING_NFTS_SQL})
select nft_id, fetched_at, 'floor_price' as field, floor_price_str as raw_text,
  cast(regexp_replace(floor_price_str, '[^0-9.]', '', 'g') as decimal(38,0)) as amount from n
union all
select nft_id, fetched_at, 'h24_volume', h24_volume,
  cast(regexp_replace(h24_volume, '[^0-9.]', '', 'g') as decimal(38,0)) from n
union all
select nft_id, fetched_at, 'h24_average_sale_price', h24_avg_sale_price,
  cast(regexp_replace(h24_avg_sale_price, '[^0-9.]', '', 'g') as decimal(38,0)) from n
"""

FLATTEN_TRENDING_LISTS_SQL = r"""
with r as (
  select cast(regexp_replace(json_extract_string(meta, '$.fetched_at'), '(Z|[+-][0-9][0-9]:?[0-9][0-9])$', '') as timestamp) as fetched_at,
    loaded_at, data
  from raw_coins_trending
), l as (
  select fetched_at, loaded_at, 'coins' as list_name, json_extract(data, '$.coins[*]') as items from r
  union all
  select fetched_at, loaded_at, 'nfts', json_extract(data, '$.nfts[*]') from r
  union all
  select fetched_at, loaded_at, 'categories', json_extract(data, '$.categories[*]') from r
)
select fetched_at, loaded_at, list_name, coalesce(len(items), 0) as elements,
  coalesce(len(list_filter(items, lambda x: json_type(x) = 'NULL')), 0) as null_elements
from l
"""

COIN_TRENDING_FREQUENCY_SQL = f"""
select coin_id, count(distinct fetched_at) as polls_listed, count(*) as appearances,
  min(rank_position) as best_position, avg(rank_position) as avg_position,
  min(fetched_at) as first_seen, max(fetched_at) as last_seen,
  avg(case when rank_position <= 5 then 1.0 else 0.0 end) as hot_share
from {_TRENDING} where coin_id is not null group by coin_id
"""

COIN_COTRENDING_PAIRS_SQL = f"""
with l as (select distinct fetched_at, coin_id from {_COINS} where coin_id is not null and fetched_at is not null)
select a.coin_id as coin_a, b.coin_id as coin_b, count(*) as shared_polls
from l a join l b on a.fetched_at = b.fetched_at and a.coin_id < b.coin_id
group by 1, 2
"""

# Components with the default link threshold of 10 shared polls; ``reach`` is
# the transitive closure of the links, so each coin reaches itself.
CO_TRENDING_COMPONENTS_SQL = f"""
with recursive l as (
  select distinct fetched_at, coin_id from {_COINS} where coin_id is not null and fetched_at is not null
),
links as (
  select a.coin_id as src, b.coin_id as dst
  from l a join l b on a.fetched_at = b.fetched_at and a.coin_id <> b.coin_id
  group by 1, 2 having count(*) >= 10
),
reach(src, dst) as (
  select src, dst from links
  union
  select r.src, k.dst from reach r join links k on r.dst = k.src
)
select src as coin_id, min(dst) as component, count(distinct dst) as size from reach group by src
"""

CATEGORY_TRENDING_DAILY_SQL = f"""
with c as (
  select *, cast(fetched_at as date) as poll_date from ({STG_TRENDING_CATEGORIES_SQL})
  where fetched_at is not null and category_id is not null
), names as (
  select poll_date, category_id, name,
    row_number() over (partition by poll_date, category_id order by count(*) desc, name) as pick
  from c where name is not null group by 1, 2, 3
), latest as (
  select poll_date, category_id, max(market_cap_usd) as last_market_cap_usd
  from c where (poll_date, category_id, fetched_at) in (
    select poll_date, category_id, max(fetched_at) from c group by 1, 2)
  group by 1, 2
)
select s.poll_date, s.category_id, n.name, s.appearances, s.polls, s.avg_cap_1h_change, l.last_market_cap_usd
from (
  select poll_date, category_id, count(*) as appearances, count(distinct fetched_at) as polls,
    avg(market_cap_1h_change) as avg_cap_1h_change
  from c group by 1, 2
) s
left join (select * from names where pick = 1) n using (poll_date, category_id)
left join latest l using (poll_date, category_id)
"""

NFT_FLOOR_CHANGES_SQL = f"""
with n as (
  select distinct * from ({STG_TRENDING_NFTS_SQL}) where nft_id is not null and fetched_at is not null
), p as (
  select nft_id, fetched_at, floor_price_native,
    lag(floor_price_native) over (partition by nft_id order by fetched_at, floor_price_native asc nulls last) as prev_floor
  from n
)
select nft_id, fetched_at, floor_price_native, prev_floor,
  floor_price_native - prev_floor as floor_change,
  case when prev_floor = 0 then null else (floor_price_native - prev_floor) / prev_floor * 100 end as floor_change_pct
from p
"""

NFT_DAILY_ACTIVITY_SQL = f"""
select cast(fetched_at as date) as poll_date, native_currency, count(distinct nft_id) as collections,
  count(*) as appearances, sum(h24_volume_usd) as total_h24_volume, max(floor_price_native) as max_floor_native
from ({INT_NFTS_ENRICHED_SQL}) where fetched_at is not null group by 1, 2
"""

TRENDING_STREAKS_SQL = f"""
with polls as (
  select fetched_at, row_number() over (order by fetched_at) as poll_no
  from (select distinct fetched_at from ({TRENDING_ELEMENTS_SQL.replace("{list}", "coins")})
        where fetched_at is not null
        union
        select distinct cast(regexp_replace(json_extract_string(meta, '$.fetched_at'),
          '(Z|[+-][0-9][0-9]:?[0-9][0-9])$', '') as timestamp) from raw_coins_trending
        where json_extract_string(meta, '$.fetched_at') is not null)
), listed as (
  select c.coin_id, c.fetched_at, min(c.score) as best_score, p.poll_no
  from {_COINS} c join polls p using (fetched_at)
  where c.coin_id is not null group by 1, 2, 4
), runs as (
  select *, poll_no - row_number() over (partition by coin_id order by poll_no) as run_id from listed
)
select coin_id, min(fetched_at) as started_at, max(fetched_at) as ended_at, count(*) as polls,
  min(best_score) + 1 as best_position
from runs group by coin_id, run_id
"""
