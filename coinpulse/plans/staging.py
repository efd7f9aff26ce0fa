"""Staging: landed JSON records typed into flat tables.

``stg_coins_markets`` is one row per landed markets record.  The trending feed
lands one row per poll, and ``stg_coins_trending``, ``stg_trending_nfts`` and
``stg_trending_categories`` each flatten one of its lists into one row per
element.  Every table ends with ``fetched_at`` (the poll time from
``meta.fetched_at``) and ``ingested_at`` (the run timestamp).  Repeated raw
rows stay repeated; cleaning happens downstream.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinpulse.functions.json_fields import FieldSpec, parse_payload, typed_fields
from coinpulse.operators.flatten import flatten_list

# stg_coins_markets columns and the JSON path each reads below the payload root.
MARKET_FIELDS = [
    FieldSpec("coin_id", "$.id", "string"),
    FieldSpec("symbol", "$.symbol", "string"),
    FieldSpec("name", "$.name", "string"),
    FieldSpec("image_url", "$.image", "string"),
    FieldSpec("current_price", "$.current_price", "double"),
    FieldSpec("market_cap", "$.market_cap", "double"),
    FieldSpec("market_cap_rank", "$.market_cap_rank", "bigint"),
    FieldSpec("fully_diluted_valuation", "$.fully_diluted_valuation", "double"),
    FieldSpec("total_volume", "$.total_volume", "double"),
    FieldSpec("high_24h", "$.high_24h", "double"),
    FieldSpec("low_24h", "$.low_24h", "double"),
    FieldSpec("price_change_24h", "$.price_change_24h", "double"),
    FieldSpec("price_change_pct_24h", "$.price_change_percentage_24h", "double"),
    FieldSpec("market_cap_change_24h", "$.market_cap_change_24h", "double"),
    FieldSpec("market_cap_change_pct_24h", "$.market_cap_change_percentage_24h", "double"),
    FieldSpec("circulating_supply", "$.circulating_supply", "double"),
    FieldSpec("total_supply", "$.total_supply", "double"),
    FieldSpec("max_supply", "$.max_supply", "double"),
    FieldSpec("all_time_high", "$.ath", "double"),
    FieldSpec("ath_change_pct", "$.ath_change_percentage", "double"),
    FieldSpec("ath_date", "$.ath_date", "timestamp_ntz"),
    FieldSpec("all_time_low", "$.atl", "double"),
    FieldSpec("atl_change_pct", "$.atl_change_percentage", "double"),
    FieldSpec("atl_date", "$.atl_date", "timestamp_ntz"),
    FieldSpec("roi_currency", "$.roi.currency", "string"),
    FieldSpec("roi_pct", "$.roi.percentage", "double"),
    FieldSpec("roi_times", "$.roi.times", "double"),
    FieldSpec("last_updated", "$.last_updated", "timestamp_ntz"),
]

# Top-level payload keys the markets staging reads (the roots of the paths above).
MARKET_KEYS_READ = [
    "id", "symbol", "name", "image", "current_price", "market_cap", "market_cap_rank",
    "fully_diluted_valuation", "total_volume", "high_24h", "low_24h", "price_change_24h",
    "price_change_percentage_24h", "market_cap_change_24h", "market_cap_change_percentage_24h",
    "circulating_supply", "total_supply", "max_supply", "ath", "ath_change_percentage",
    "ath_date", "atl", "atl_change_percentage", "atl_date", "roi", "last_updated",
]

# stg_coins_trending columns, read below each element of data.coins.
TRENDING_COIN_FIELDS = [
    FieldSpec("coin_id", "$.item.id", "string"),
    FieldSpec("coin_numeric_id", "$.item.coin_id", "bigint"),
    FieldSpec("name", "$.item.name", "string"),
    FieldSpec("symbol", "$.item.symbol", "string"),
    FieldSpec("market_cap_rank", "$.item.market_cap_rank", "bigint"),
    FieldSpec("image_thumb", "$.item.thumb", "string"),
    FieldSpec("image_small", "$.item.small", "string"),
    FieldSpec("image_large", "$.item.large", "string"),
    FieldSpec("slug", "$.item.slug", "string"),
    FieldSpec("price_btc", "$.item.price_btc", "double"),
    FieldSpec("score", "$.item.score", "bigint"),
    FieldSpec("current_price_usd", "$.item.data.price", "double"),
    FieldSpec("current_price_btc", "$.item.data.price_btc", "double"),
    FieldSpec("market_cap_str", "$.item.data.market_cap", "string"),
    FieldSpec("market_cap_btc", "$.item.data.market_cap_btc", "double"),
    FieldSpec("total_volume_str", "$.item.data.total_volume", "string"),
    FieldSpec("total_volume_btc", "$.item.data.total_volume_btc", "double"),
    FieldSpec("sparkline_url", "$.item.data.sparkline", "string"),
    FieldSpec("content_title", "$.item.data.content.title", "string"),
    FieldSpec("content_description", "$.item.data.content.description", "string"),
]

# stg_trending_categories columns, read below each element of data.categories.
TRENDING_CATEGORY_FIELDS = [
    FieldSpec("category_id", "$.id", "bigint"),
    FieldSpec("name", "$.name", "string"),
    FieldSpec("slug", "$.slug", "string"),
    FieldSpec("coins_count", "$.coins_count", "bigint"),
    FieldSpec("market_cap_1h_change", "$.market_cap_1h_change", "double"),
    FieldSpec("market_cap_usd", "$.data.market_cap", "double"),
    FieldSpec("market_cap_btc", "$.data.market_cap_btc", "double"),
    FieldSpec("total_volume_usd", "$.data.total_volume", "double"),
    FieldSpec("total_volume_btc", "$.data.total_volume_btc", "double"),
    FieldSpec("sparkline_url", "$.data.sparkline", "string"),
]

# stg_trending_nfts columns, read below each element of data.nfts.
TRENDING_NFT_FIELDS = [
    FieldSpec("nft_id", "$.id", "string"),
    FieldSpec("name", "$.name", "string"),
    FieldSpec("symbol", "$.symbol", "string"),
    FieldSpec("nft_contract_id", "$.nft_contract_id", "bigint"),
    FieldSpec("image_thumb", "$.thumb", "string"),
    FieldSpec("native_currency", "$.native_currency_symbol", "string"),
    FieldSpec("floor_price_native", "$.floor_price_in_native_currency", "double"),
    FieldSpec("floor_price_pct_24h", "$.floor_price_24h_percentage_change", "double"),
    FieldSpec("floor_price_str", "$.data.floor_price", "string"),
    FieldSpec("h24_volume", "$.data.h24_volume", "string"),
    FieldSpec("h24_avg_sale_price", "$.data.h24_average_sale_price", "string"),
    FieldSpec("sparkline_url", "$.data.sparkline", "string"),
]

# Which list of a trending poll each flattened table reads.
TRENDING_LISTS = {
    "stg_coins_trending": ("coins", TRENDING_COIN_FIELDS),
    "stg_trending_nfts": ("nfts", TRENDING_NFT_FIELDS),
    "stg_trending_categories": ("categories", TRENDING_CATEGORY_FIELDS),
}


def run_stamp(run_ts: dt.datetime | None) -> Column:
    """``ingested_at``: the given run time, else the query's own current time."""
    if run_ts is None:
        return F.current_timestamp().alias("ingested_at")
    return F.lit(run_ts).cast("timestamp").alias("ingested_at")


def parse_envelope(raw: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """``(v, fetched_at, is_full_poll, *extra)``: payload as VARIANT, poll time, poll kind.

    One row per raw row.  ``is_full_poll`` is false for watch-list requests,
    whose ``meta`` carries an ``ids`` entry.
    """
    meta = parse_payload(F.col("meta"))
    return raw.select(
        parse_payload(F.col("data")).alias("v"),
        F.variant_get(meta, "$.fetched_at", "timestamp_ntz").alias("fetched_at"),
        F.try_variant_get(meta, "$.ids", "variant").isNull().alias("is_full_poll"),
        *(extra or []),
    )


def stg_coins_markets(envelopes: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """One typed row per landed markets record: 28 payload fields, poll time, run time."""
    return envelopes.select(*typed_fields(F.col("v"), MARKET_FIELDS), "fetched_at", run_stamp(run_ts))


def flatten_typed(envelopes: DataFrame, list_name: str, fields: list[FieldSpec],
                  run_ts: dt.datetime | None = None) -> DataFrame:
    """One row per element of ``list_name`` in each trending poll, typed by ``fields``."""
    items = flatten_list(envelopes, "v", list_name, "item", keep=["fetched_at"])
    return items.select(*typed_fields(F.col("item"), fields), "fetched_at", run_stamp(run_ts))


def stg_trending_list(envelopes: DataFrame, table: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """One typed row per element of one list of each trending poll."""
    list_name, fields = TRENDING_LISTS[table]
    return flatten_typed(envelopes, list_name, fields, run_ts)


def stg_coins_trending(envelopes: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    return stg_trending_list(envelopes, "stg_coins_trending", run_ts)


def stg_trending_nfts(envelopes: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    return stg_trending_list(envelopes, "stg_trending_nfts", run_ts)


def stg_trending_categories(envelopes: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    return stg_trending_list(envelopes, "stg_trending_categories", run_ts)


# ---------------------------------------------------------------------------
# DuckDB statements of the staged tables over views named as the landed tables,
# written independently of the field lists above so that a wrong path shows up
# as a difference.  The run timestamp is left out.  Timestamps drop their zone
# suffix and keep the wall-clock time; integers round half away from zero.

STG_COINS_MARKETS_SQL = r"""
select
  json_extract_string(data, '$.id') as coin_id,
  json_extract_string(data, '$.symbol') as symbol,
  json_extract_string(data, '$.name') as name,
  json_extract_string(data, '$.image') as image_url,
  cast(json_extract_string(data, '$.current_price') as double) as current_price,
  cast(json_extract_string(data, '$.market_cap') as double) as market_cap,
  cast(round(cast(json_extract_string(data, '$.market_cap_rank') as double)) as bigint) as market_cap_rank,
  cast(json_extract_string(data, '$.fully_diluted_valuation') as double) as fully_diluted_valuation,
  cast(json_extract_string(data, '$.total_volume') as double) as total_volume,
  cast(json_extract_string(data, '$.high_24h') as double) as high_24h,
  cast(json_extract_string(data, '$.low_24h') as double) as low_24h,
  cast(json_extract_string(data, '$.price_change_24h') as double) as price_change_24h,
  cast(json_extract_string(data, '$.price_change_percentage_24h') as double) as price_change_pct_24h,
  cast(json_extract_string(data, '$.market_cap_change_24h') as double) as market_cap_change_24h,
  cast(json_extract_string(data, '$.market_cap_change_percentage_24h') as double) as market_cap_change_pct_24h,
  cast(json_extract_string(data, '$.circulating_supply') as double) as circulating_supply,
  cast(json_extract_string(data, '$.total_supply') as double) as total_supply,
  cast(json_extract_string(data, '$.max_supply') as double) as max_supply,
  cast(json_extract_string(data, '$.ath') as double) as all_time_high,
  cast(json_extract_string(data, '$.ath_change_percentage') as double) as ath_change_pct,
  cast(regexp_replace(json_extract_string(data, '$.ath_date'), '(Z|[+-][0-9][0-9]:?[0-9][0-9])$', '') as timestamp) as ath_date,
  cast(json_extract_string(data, '$.atl') as double) as all_time_low,
  cast(json_extract_string(data, '$.atl_change_percentage') as double) as atl_change_pct,
  cast(regexp_replace(json_extract_string(data, '$.atl_date'), '(Z|[+-][0-9][0-9]:?[0-9][0-9])$', '') as timestamp) as atl_date,
  json_extract_string(data, '$.roi.currency') as roi_currency,
  cast(json_extract_string(data, '$.roi.percentage') as double) as roi_pct,
  cast(json_extract_string(data, '$.roi.times') as double) as roi_times,
  cast(regexp_replace(json_extract_string(data, '$.last_updated'), '(Z|[+-][0-9][0-9]:?[0-9][0-9])$', '') as timestamp) as last_updated,
  cast(regexp_replace(json_extract_string(meta, '$.fetched_at'), '(Z|[+-][0-9][0-9]:?[0-9][0-9])$', '') as timestamp) as fetched_at
from raw_coins_markets
"""

# One row per element of a list of each trending poll: (fetched_at, loaded_at, e).
TRENDING_ELEMENTS_SQL = r"""
select
  cast(regexp_replace(json_extract_string(meta, '$.fetched_at'), '(Z|[+-][0-9][0-9]:?[0-9][0-9])$', '') as timestamp) as fetched_at,
  loaded_at,
  unnest(json_extract(data, '$.{list}[*]')) as e
from raw_coins_trending
"""

STG_COINS_TRENDING_SQL = r"""
select
  json_extract_string(e, '$.item.id') as coin_id,
  cast(round(cast(json_extract_string(e, '$.item.coin_id') as double)) as bigint) as coin_numeric_id,
  json_extract_string(e, '$.item.name') as name,
  json_extract_string(e, '$.item.symbol') as symbol,
  cast(round(cast(json_extract_string(e, '$.item.market_cap_rank') as double)) as bigint) as market_cap_rank,
  json_extract_string(e, '$.item.thumb') as image_thumb,
  json_extract_string(e, '$.item.small') as image_small,
  json_extract_string(e, '$.item.large') as image_large,
  json_extract_string(e, '$.item.slug') as slug,
  cast(json_extract_string(e, '$.item.price_btc') as double) as price_btc,
  cast(round(cast(json_extract_string(e, '$.item.score') as double)) as bigint) as score,
  cast(json_extract_string(e, '$.item.data.price') as double) as current_price_usd,
  cast(json_extract_string(e, '$.item.data.price_btc') as double) as current_price_btc,
  json_extract_string(e, '$.item.data.market_cap') as market_cap_str,
  cast(json_extract_string(e, '$.item.data.market_cap_btc') as double) as market_cap_btc,
  json_extract_string(e, '$.item.data.total_volume') as total_volume_str,
  cast(json_extract_string(e, '$.item.data.total_volume_btc') as double) as total_volume_btc,
  json_extract_string(e, '$.item.data.sparkline') as sparkline_url,
  json_extract_string(e, '$.item.data.content.title') as content_title,
  json_extract_string(e, '$.item.data.content.description') as content_description,
  fetched_at
from (""" + TRENDING_ELEMENTS_SQL.replace("{list}", "coins") + ")"

STG_TRENDING_NFTS_SQL = r"""
select
  json_extract_string(e, '$.id') as nft_id,
  json_extract_string(e, '$.name') as name,
  json_extract_string(e, '$.symbol') as symbol,
  cast(round(cast(json_extract_string(e, '$.nft_contract_id') as double)) as bigint) as nft_contract_id,
  json_extract_string(e, '$.thumb') as image_thumb,
  json_extract_string(e, '$.native_currency_symbol') as native_currency,
  cast(json_extract_string(e, '$.floor_price_in_native_currency') as double) as floor_price_native,
  cast(json_extract_string(e, '$.floor_price_24h_percentage_change') as double) as floor_price_pct_24h,
  json_extract_string(e, '$.data.floor_price') as floor_price_str,
  json_extract_string(e, '$.data.h24_volume') as h24_volume,
  json_extract_string(e, '$.data.h24_average_sale_price') as h24_avg_sale_price,
  json_extract_string(e, '$.data.sparkline') as sparkline_url,
  fetched_at
from (""" + TRENDING_ELEMENTS_SQL.replace("{list}", "nfts") + ")"

STG_TRENDING_CATEGORIES_SQL = r"""
select
  cast(round(cast(json_extract_string(e, '$.id') as double)) as bigint) as category_id,
  json_extract_string(e, '$.name') as name,
  json_extract_string(e, '$.slug') as slug,
  cast(round(cast(json_extract_string(e, '$.coins_count') as double)) as bigint) as coins_count,
  cast(json_extract_string(e, '$.market_cap_1h_change') as double) as market_cap_1h_change,
  cast(json_extract_string(e, '$.data.market_cap') as double) as market_cap_usd,
  cast(json_extract_string(e, '$.data.market_cap_btc') as double) as market_cap_btc,
  cast(json_extract_string(e, '$.data.total_volume') as double) as total_volume_usd,
  cast(json_extract_string(e, '$.data.total_volume_btc') as double) as total_volume_btc,
  json_extract_string(e, '$.data.sparkline') as sparkline_url,
  fetched_at
from (""" + TRENDING_ELEMENTS_SQL.replace("{list}", "categories") + ")"
