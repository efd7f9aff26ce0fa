"""Enriched tables: nulls filled, money text parsed, poll-to-poll price changes added."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinpulse.functions.arithmetic import price_change_pct, price_diff, rank_position
from coinpulse.functions.money import parse_amount_lenient, parse_amount_strict
from coinpulse.operators.sequence import order_struct, previous_value
from coinpulse.plans.staging import (
    STG_COINS_MARKETS_SQL,
    STG_COINS_TRENDING_SQL,
    STG_TRENDING_NFTS_SQL,
    run_stamp,
)

# Null defaults of int_coins_enriched, in the order its base columns are listed.
COIN_DEFAULTS = [
    ("symbol", ""),
    ("name", ""),
    ("current_price", 0.0),
    ("market_cap", 0.0),
    ("market_cap_rank", -1),
    ("total_volume", 0.0),
    ("price_change_pct_24h", 0.0),
    ("circulating_supply", 0.0),
    ("all_time_high", 0.0),
    ("all_time_low", 0.0),
]

# Order of a coin's rows: poll time, then provider time, then price (each
# ascending, nulls last); the remaining columns only make ties deterministic.
COIN_ORDER = [
    "fetched_at", "last_updated", "current_price",
    "market_cap", "market_cap_rank", "total_volume", "price_change_pct_24h",
    "circulating_supply", "all_time_high", "all_time_low", "symbol", "name",
]

COINS_ENRICHED_COLUMNS = [
    "coin_id", "symbol", "name", "current_price", "prev_price", "market_cap", "market_cap_rank",
    "total_volume", "price_change_pct_24h", "circulating_supply", "all_time_high",
    "all_time_low", "fetched_at", "last_updated", "ingested_at", "price_diff",
    "price_change_pct_since_prev",
]


def fill_market_defaults(stg: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """The base rows of int_coins_enriched: staged market rows with null defaults."""
    filled = [F.coalesce(F.col(c), F.lit(d)).alias(c) for c, d in COIN_DEFAULTS]
    return stg.select("coin_id", *filled, "last_updated", "fetched_at", run_stamp(run_ts))


def add_price_changes(with_prev: DataFrame) -> DataFrame:
    """Adds ``price_diff`` and ``price_change_pct_since_prev`` and orders the columns."""
    cur, prev = F.col("current_price"), F.col("prev_price")
    return with_prev.select(
        *[c for c in COINS_ENRICHED_COLUMNS if c not in ("price_diff", "price_change_pct_since_prev")],
        price_diff(cur, prev).alias("price_diff"),
        price_change_pct(cur, prev).alias("price_change_pct_since_prev"),
    )


def with_previous_price(base: DataFrame, dates: list[dt.date | None] | None = None) -> DataFrame:
    """Adds ``prev_price``: the coin's preceding filled price, 0 on its first row.

    With ``dates``, only the rows of those dates are returned.
    """
    prev = previous_value(base, ["coin_id"], COIN_ORDER, "current_price", "prev_price", dates=dates)
    return prev.withColumn("prev_price", F.coalesce(F.col("prev_price"), F.lit(0.0)))


def int_coins_enriched(stg: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """Full build: every staged market row, filled, with its previous price and changes."""
    return add_price_changes(with_previous_price(fill_market_defaults(stg, run_ts)))


def last_stored_prices(history: DataFrame) -> DataFrame:
    """One seed row per coin: its latest timed stored row's order columns (null ids form one group).

    Rows without a poll time sort after every timed row, so rows newer than
    the mark come before them and never take them as their previous row.
    """
    row = F.struct(*[F.col(c) for c in COIN_ORDER])
    timed = history.where(F.col("fetched_at").isNotNull())
    latest = timed.groupBy("coin_id").agg(F.max_by(row, order_struct(COIN_ORDER)).alias("s"))
    return latest.select("coin_id", "s.*")


def int_coins_enriched_increment(base: DataFrame, history: DataFrame) -> DataFrame:
    """New filled rows, each coin's first one seeded with the coin's latest stored price.

    ``base`` holds rows later than every ``history`` row, so no stored row's
    previous price can change and only each coin's last stored row matters.
    That row comes from the whole history (coins can skip polls), found by a
    partial aggregate rather than by sorting the history.
    """
    seeds = last_stored_prices(history).withColumn("__stored", F.lit(True))
    both = base.withColumn("__stored", F.lit(False)).unionByName(seeds, allowMissingColumns=True)
    with_prev = with_previous_price(both).where(~F.col("__stored")).drop("__stored")
    return add_price_changes(with_prev)


def _text(column: str):
    return F.coalesce(F.col(column), F.lit("")).alias(column)


def _zero(column: str):
    return F.coalesce(F.col(column), F.lit(0)).alias(column)


def int_trending_enriched(stg: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """Trending coin rows with text and numbers filled, a 1-based position and parsed money.

    Money text is parsed leniently: text that is not a number gives null, and
    the two parsed amounts get no default.
    """
    return stg.select(
        "coin_id",
        _text("name"),
        _text("symbol"),
        _zero("market_cap_rank"),
        _text("image_thumb"),
        _text("image_small"),
        _text("image_large"),
        _text("slug"),
        rank_position(F.col("score")).alias("rank_position"),
        _zero("current_price_usd"),
        _zero("current_price_btc"),
        parse_amount_lenient(F.col("market_cap_str")).alias("market_cap_usd"),
        parse_amount_lenient(F.col("total_volume_str")).alias("total_volume_usd"),
        _zero("market_cap_btc"),
        _zero("total_volume_btc"),
        _text("sparkline_url"),
        _text("content_title"),
        _text("content_description"),
        "fetched_at",
        run_stamp(run_ts),
    )


def int_nfts_enriched(stg: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """NFT rows with floor price, 24h volume and average sale parsed strictly.

    Unparsable money text fails the job (ANSI cast), so nothing is written.
    """
    return stg.select(
        "nft_id", "name", "symbol", "native_currency", "floor_price_native", "floor_price_pct_24h",
        parse_amount_strict(F.col("floor_price_str")).alias("floor_price_usd"),
        parse_amount_strict(F.col("h24_volume")).alias("h24_volume_usd"),
        parse_amount_strict(F.col("h24_avg_sale_price")).alias("h24_avg_sale_usd"),
        "fetched_at",
        run_stamp(run_ts),
    )


# ---------------------------------------------------------------------------
# DuckDB statements of the enriched tables (without the run timestamp), made from
# the column lists above and the staged statements; the tests compare them with the jobs.

def _filled(defaults) -> str:
    return ", ".join(f"coalesce({column}, {default!r}) as {column}" for column, default in defaults)


def _amount(column: str, cast: str = "cast") -> str:
    return f"{cast}(regexp_replace({column}, '[^0-9.]', '', 'g') as decimal(38,0))"


INT_COINS_ENRICHED_SQL = f"""
select *, coalesce(current_price - nullif(prev_price, 0), 0) as price_diff,
  coalesce((current_price - prev_price) / nullif(prev_price, 0) * 100, 0) as price_change_pct_since_prev
from (
  select *, lag(current_price, 1, 0.0) over (partition by coin_id order by {", ".join(COIN_ORDER)}) as prev_price
  from (select coin_id, {_filled(COIN_DEFAULTS)}, last_updated, fetched_at from ({STG_COINS_MARKETS_SQL}))
)
"""

_TRENDING_DEFAULTS = [(c, "") for c in (
    "name", "symbol", "image_thumb", "image_small", "image_large", "slug", "sparkline_url", "content_title", "content_description",
)] + [(c, 0) for c in ("market_cap_rank", "current_price_usd", "current_price_btc", "market_cap_btc", "total_volume_btc")]

INT_TRENDING_ENRICHED_SQL = f"""
select coin_id, fetched_at, {_filled(_TRENDING_DEFAULTS)}, 1 + coalesce(score, 0) as rank_position,
  {_amount("market_cap_str", "try_cast")} as market_cap_usd, {_amount("total_volume_str", "try_cast")} as total_volume_usd
from ({STG_COINS_TRENDING_SQL})
"""

INT_NFTS_ENRICHED_SQL = f"""
select * exclude (nft_contract_id, image_thumb, sparkline_url, floor_price_str, h24_volume, h24_avg_sale_price),
  {_amount("floor_price_str")} as floor_price_usd, {_amount("h24_volume")} as h24_volume_usd,
  {_amount("h24_avg_sale_price")} as h24_avg_sale_usd
from ({STG_TRENDING_NFTS_SQL})
"""
