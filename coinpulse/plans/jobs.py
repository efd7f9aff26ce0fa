"""Runnable jobs: each takes ``(spark, source_dir)`` and returns a DataFrame.

``source_dir`` is the folder holding the landed tables (``raw_coins_markets``,
``raw_coins_trending``, ``poll_log``) as Parquet.  Each job builds what it
needs from the raw feeds with Spark; the table-building jobs compute a full
build, as a full refresh would write it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinpulse.functions import money
from coinpulse.functions.json_fields import poll_time
from coinpulse.operators import graph
from coinpulse.operators.snapshot import latest_snapshot
from coinpulse.plans import enriched, feed_reports, market_history, market_reports, marts, models, price_history, staging, trending_reports
from coinpulse.plans import trending_forecast as forecast
from coinpulse.plans.incremental import Refresh, refresh_table
from coinpulse.session import configure, work_folder
from coinpulse.sources.raw import ARCHIVE, MARKETS, TRENDING, ingest_raw, is_record, read_poll_log, read_raw
from coinpulse.sources.store import TableStore


def market_envelopes(spark: SparkSession, source_dir: str) -> DataFrame:
    configure(spark)
    return staging.parse_envelope(read_raw(spark, source_dir, MARKETS))


def trending_envelopes(spark: SparkSession, source_dir: str) -> DataFrame:
    configure(spark)
    return staging.parse_envelope(read_raw(spark, source_dir, TRENDING))


def stg_coins_markets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landed markets record typed into one row."""
    return staging.stg_coins_markets(market_envelopes(spark, source_dir))


def stg_coins_trending(spark: SparkSession, source_dir: str) -> DataFrame:
    """One typed row per coin listed in each trending poll."""
    return staging.stg_coins_trending(trending_envelopes(spark, source_dir))


def stg_trending_nfts(spark: SparkSession, source_dir: str) -> DataFrame:
    """One typed row per NFT collection listed in each trending poll."""
    return staging.stg_trending_nfts(trending_envelopes(spark, source_dir))


def stg_trending_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """One typed row per category listed in each trending poll."""
    return staging.stg_trending_categories(trending_envelopes(spark, source_dir))


def int_coins_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Market rows filled, with each coin's previous price and the change since it."""
    return enriched.int_coins_enriched(stg_coins_markets(spark, source_dir))


def int_trending_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trending coin rows filled, positioned and with money text parsed leniently."""
    return enriched.int_trending_enriched(stg_coins_trending(spark, source_dir))


def int_nfts_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """NFT rows with money text parsed strictly (the job fails on junk)."""
    return enriched.int_nfts_enriched(stg_trending_nfts(spark, source_dir))


def mart_top_movers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top 20 provider 24h gainers of the latest market poll."""
    return marts.mart_top_movers(int_coins_enriched(spark, source_dir))


def mart_trending_coins(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trending rows with liquidity, tier, category and whole-day KPIs."""
    return marts.mart_trending_coins(int_trending_enriched(spark, source_dir))


# ------------------------------------------------------------ stored model tables
def _stored_model(spark: SparkSession, source_dir: str, table: str, location: str | None = None) -> DataFrame:
    """Full refresh of ``table`` and its upstream tables at ``location``; returns the stored rows.

    Without a location, the tables go to a new folder under the session's checkpoint root.
    """
    configure(spark)
    store = TableStore(spark, location or work_folder(spark, table))
    markets, trending = read_raw(spark, source_dir, MARKETS), read_raw(spark, source_dir, TRENDING)
    return refresh_table(store, markets, trending, table, full=True)


def stored_stg_coins_markets(spark: SparkSession, source_dir: str, location: str | None = None) -> DataFrame:
    """Builds and stores the stg_coins_markets table; returns its rows."""
    return _stored_model(spark, source_dir, "stg_coins_markets", location)


def stored_stg_coins_trending(spark: SparkSession, source_dir: str, location: str | None = None) -> DataFrame:
    """Builds and stores the stg_coins_trending table; returns its rows."""
    return _stored_model(spark, source_dir, "stg_coins_trending", location)


def stored_stg_trending_nfts(spark: SparkSession, source_dir: str, location: str | None = None) -> DataFrame:
    """Builds and stores the stg_trending_nfts table; returns its rows."""
    return _stored_model(spark, source_dir, "stg_trending_nfts", location)


def stored_stg_trending_categories(spark: SparkSession, source_dir: str, location: str | None = None) -> DataFrame:
    """Builds and stores the stg_trending_categories table; returns its rows."""
    return _stored_model(spark, source_dir, "stg_trending_categories", location)


def stored_int_coins_enriched(spark: SparkSession, source_dir: str, location: str | None = None) -> DataFrame:
    """Builds and stores stg_coins_markets and int_coins_enriched; returns the enriched rows."""
    return _stored_model(spark, source_dir, "int_coins_enriched", location)


def stored_int_trending_enriched(spark: SparkSession, source_dir: str, location: str | None = None) -> DataFrame:
    """Builds and stores stg_coins_trending and int_trending_enriched; returns the enriched rows."""
    return _stored_model(spark, source_dir, "int_trending_enriched", location)


def stored_int_nfts_enriched(spark: SparkSession, source_dir: str, location: str | None = None) -> DataFrame:
    """Builds and stores stg_trending_nfts and int_nfts_enriched; fails the run on junk money text."""
    return _stored_model(spark, source_dir, "int_nfts_enriched", location)


def stored_mart_top_movers(spark: SparkSession, source_dir: str, location: str | None = None) -> DataFrame:
    """Builds and stores the market tables and adds the latest leaderboard to those stored at ``location``.

    Returns the list of this run; earlier runs' lists stay in the table.
    """
    _stored_model(spark, source_dir, "int_coins_enriched", location := location or work_folder(spark, "mart_top_movers"))
    store = TableStore(spark, location)
    Refresh(store, full=True).mart_top_movers(keep_lists=True)
    return latest_snapshot(store.read("mart_top_movers"), "ingested_at")


def stored_mart_trending_coins(spark: SparkSession, source_dir: str, location: str | None = None) -> DataFrame:
    """Builds and stores the trending tables through mart_trending_coins; returns the mart rows."""
    return _stored_model(spark, source_dir, "mart_trending_coins", location)


# ---------------------------------------------------------------- market reports
def latest_poll_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged rows of the single latest markets poll."""
    return market_reports.latest_poll_rows(stg_coins_markets(spark, source_dir))


def top_k_movers(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """The latest poll's first ``k`` coins by provider 24h change."""
    return market_reports.top_k_movers(stg_coins_markets(spark, source_dir), k)


def top_losers_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest poll's 20 lowest provider 24h changes."""
    return market_reports.top_losers_latest(stg_coins_markets(spark, source_dir))


def top_movers_by_poll_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest poll's 20 largest rises since each coin's previous poll."""
    return market_reports.top_movers_by_poll_change(int_coins_enriched(spark, source_dir))


def top_movers_every_poll(spark: SparkSession, source_dir: str) -> DataFrame:
    """The top 20 provider 24h gainers of every markets poll."""
    return market_reports.top_movers_every_poll(int_coins_enriched(spark, source_dir))


def previous_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every market row with its coin's preceding polled price."""
    return market_reports.previous_price(stg_coins_markets(spark, source_dir))


def market_breadth_per_poll(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per markets poll: coins rising, falling and flat, mean change, total cap."""
    return market_reports.market_breadth_per_poll(stg_coins_markets(spark, source_dir))


def one_row_per_coin_poll(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged market rows reduced to one per coin and poll."""
    return market_reports.one_row_per_coin_poll(stg_coins_markets(spark, source_dir))


def hourly_price_bars(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly open, high, low and close of each coin's polled price."""
    return market_reports.hourly_price_bars(stg_coins_markets(spark, source_dir))


def coin_latest_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each coin's most recent enriched row, flagged when older than the latest full poll."""
    envelopes = market_envelopes(spark, source_dir)
    return market_reports.coin_latest_state(enriched.int_coins_enriched(staging.stg_coins_markets(envelopes)), envelopes)


def daily_market_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day of market polls: polls, coins, closing market cap and top gainer."""
    envelopes = market_envelopes(spark, source_dir)
    coins = enriched.int_coins_enriched(staging.stg_coins_markets(envelopes))
    return market_reports.daily_market_summary(coins, envelopes)


def market_rank_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every market-cap rank change of a coin between consecutive full polls."""
    envelopes = market_envelopes(spark, source_dir)
    return market_reports.market_rank_changes(staging.stg_coins_markets(envelopes), envelopes)


def trending_vs_market_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each trending coin's price against its latest earlier market price."""
    return market_reports.trending_vs_market_price(
        stg_coins_trending(spark, source_dir), stg_coins_markets(spark, source_dir)
    )


def approx_change_quantiles_per_poll(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of 24h change per markets poll."""
    return market_reports.approx_change_quantiles_per_poll(stg_coins_markets(spark, source_dir))


def market_index_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """A market-cap-weighted index of all polled coins, chained from day to day."""
    return price_history.market_index_daily(stg_coins_markets(spark, source_dir))


def _market_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Envelopes of the markets feed and its archive, without records that aren't JSON objects."""
    configure(spark)
    landed = read_raw(spark, source_dir, MARKETS).unionByName(read_raw(spark, source_dir, ARCHIVE))
    return staging.parse_envelope(landed.where(is_record()))


def coin_risk_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per coin: its deepest fall from a peak and how strongly it moves with the market."""
    return market_history.coin_risk_report(staging.stg_coins_markets(_market_history(spark, source_dir)))


def market_tier_migration(spark: SparkSession, source_dir: str, location: str | None = None) -> DataFrame:
    """How many coins move between market-cap tiers per day.

    The rank changes behind them go to the table ``market_rank_changes`` at ``location``.
    """
    envelopes = _market_history(spark, source_dir)
    rows = staging.stg_coins_markets(envelopes)
    store = TableStore(spark, location or work_folder(spark, "market_tier_migration"))
    store.replace("market_rank_changes", market_reports.market_rank_changes(rows, envelopes))
    return market_history.market_tier_migration(rows, envelopes)


def movers_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily returns of the top 20 movers, held until the next day, beside those of all coins."""
    envelopes = _market_history(spark, source_dir)
    return market_history.movers_backtest(staging.stg_coins_markets(envelopes), envelopes)


def watchlist_poll_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gaps in the minute-level polling of watch-list coins."""
    configure(spark)
    return market_reports.watchlist_poll_gaps(read_raw(spark, source_dir, MARKETS))


def trending_price_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each coin's market price moved around the start of each trending streak."""
    return market_reports.trending_price_impact(trending_streaks(spark, source_dir), stg_coins_markets(spark, source_dir))


def coin_volatility_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per coin and day, the deviation of its poll-to-poll returns."""
    return price_history.coin_volatility_daily(stg_coins_markets(spark, source_dir))


# -------------------------------------------------------------- trending reports
def market_tier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Market-cap tier of each trending coin row."""
    return trending_reports.market_tier(int_trending_enriched(spark, source_dir))


def trend_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trend category of each trending coin row by its list position."""
    return trending_reports.trend_category(int_trending_enriched(spark, source_dir))


def liquidity_ratio(spark: SparkSession, source_dir: str) -> DataFrame:
    """Volume-to-market-cap ratio of each trending coin row."""
    return trending_reports.liquidity_ratio(int_trending_enriched(spark, source_dir))


def daily_trending_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per calendar day of trending polls: the five trending KPIs."""
    return marts.daily_trending_summary(int_trending_enriched(spark, source_dir))


def attach_daily_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every trending row with its day's KPIs."""
    rows = int_trending_enriched(spark, source_dir)
    attached = marts.attach_daily_summary(rows, marts.daily_trending_summary(rows))
    return attached.select("coin_id", "fetched_at", "rank_position", *marts.KPI_COLUMNS)


def parse_money_lenient(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trending money text parsed to whole numbers, null for non-numbers."""
    return trending_reports.parse_money_lenient(stg_coins_trending(spark, source_dir))


def parse_money_strict(spark: SparkSession, source_dir: str) -> DataFrame:
    """NFT money text parsed to whole numbers; the job fails on non-numbers."""
    fields = trending_reports.nft_money_fields(stg_trending_nfts(spark, source_dir))
    return fields.withColumn("amount", money.parse_amount_strict(fields["raw_text"]))


def flatten_trending_lists(spark: SparkSession, source_dir: str) -> DataFrame:
    """Elements and JSON-null elements each trending poll yields per list."""
    configure(spark)
    envelopes = staging.parse_envelope(read_raw(spark, source_dir, TRENDING), extra=["loaded_at"])
    return trending_reports.flatten_trending_lists(envelopes)


def trending_streaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs of consecutive trending polls in which each coin stayed listed."""
    envelopes = trending_envelopes(spark, source_dir)
    return trending_reports.trending_streaks(staging.stg_coins_trending(envelopes), envelopes)


def coin_trending_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often and how high each coin trended."""
    return trending_reports.coin_trending_frequency(int_trending_enriched(spark, source_dir))


def coin_cotrending_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Polls listing each pair of coins together."""
    return trending_reports.coin_cotrending_pairs(stg_coins_trending(spark, source_dir))


def co_trending_components(spark: SparkSession, source_dir: str, min_shared: int = 10) -> DataFrame:
    """Connected components of coins linked by ``min_shared``+ shared trending polls."""
    links = trending_reports.co_listing_links(stg_coins_trending(spark, source_dir), min_shared)
    labels = graph.connected_components(links)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(F.col("id").alias("coin_id"), "component", "size")


def category_trending_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day and trending category: appearances, polls, cap change and latest cap."""
    return trending_reports.category_trending_daily(stg_trending_categories(spark, source_dir))


def nft_floor_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Native floor price change of each NFT collection between appearances."""
    return trending_reports.nft_floor_changes(stg_trending_nfts(spark, source_dir))


def nft_daily_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day and native currency: trending NFT collections and their 24h volume."""
    return trending_reports.nft_daily_activity(int_nfts_enriched(spark, source_dir))


def approx_daily_distinct_trending_coins(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct trending coins per day from fixed-size sketches."""
    return trending_reports.approx_daily_distinct_trending_coins(int_trending_enriched(spark, source_dir))


# ------------------------------------------------------------------ feed reports
def both_feeds(spark: SparkSession, source_dir: str) -> DataFrame:
    """``(feed, fetched_at, loaded_at)`` of every landed row of both feeds."""
    configure(spark)
    parts = []
    for feed, table in (("markets", MARKETS), ("trending", TRENDING)):
        raw = read_raw(spark, source_dir, table)
        parts.append(raw.select(F.lit(feed).alias("feed"), poll_time(F.col("meta")).alias("fetched_at"), "loaded_at"))
    return parts[0].unionByName(parts[1])


def poll_health_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily health of the poller per endpoint."""
    configure(spark)
    return feed_reports.poll_health_daily(read_poll_log(spark, source_dir))


def payload_key_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top-level market payload keys with their first and last appearance."""
    return feed_reports.payload_key_drift(market_envelopes(spark, source_dir))


def feed_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per feed: newest poll, newest load, untimed rows and median landing delay."""
    return feed_reports.feed_freshness(both_feeds(spark, source_dir))


def late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per feed and day: rows that landed after a later poll had landed."""
    return feed_reports.late_arrival_report(both_feeds(spark, source_dir))


def raw_repeat_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per feed: exact repeats, re-landed records and keys listed twice in one poll."""
    configure(spark)
    markets = read_raw(spark, source_dir, MARKETS)
    trending = read_raw(spark, source_dir, TRENDING)
    market_keys = staging.stg_coins_markets(staging.parse_envelope(markets)).select(
        F.col("coin_id").alias("item_id"), "fetched_at"
    )
    trending_keys = staging.stg_coins_trending(staging.parse_envelope(trending)).select(
        F.col("coin_id").alias("item_id"), "fetched_at"
    )
    return feed_reports.raw_repeat_counts(markets, market_keys, "markets").unionByName(
        feed_reports.raw_repeat_counts(trending, trending_keys, "trending")
    )


def poll_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each markets poll of the request log checked against the rows that landed."""
    configure(spark)
    return feed_reports.poll_completeness(read_poll_log(spark, source_dir), read_raw(spark, source_dir, MARKETS))


def staging_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Full builds of the four staging tables."""
    markets = market_envelopes(spark, source_dir)
    trending = trending_envelopes(spark, source_dir)
    return {
        "stg_coins_markets": staging.stg_coins_markets(markets),
        "stg_coins_trending": staging.stg_coins_trending(trending),
        "stg_trending_categories": staging.stg_trending_categories(trending),
        "stg_trending_nfts": staging.stg_trending_nfts(trending),
    }


def staging_not_null_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null counts of the seven checked staging columns; no row is removed."""
    return feed_reports.not_null_report(staging_tables(spark, source_dir))


# ------------------------------------------------------------ ingest and quarantine
def _ingested(spark: SparkSession, source_dir: str, feed: str, location: str | None) -> DataFrame:
    configure(spark)
    clean, broken = ingest_raw(read_raw(spark, source_dir, feed))
    TableStore(spark, location or work_folder(spark, f"ingest_{feed}")).replace(f"{feed}_quarantine", broken)
    return clean


def ingest_raw_markets(spark: SparkSession, source_dir: str, location: str | None = None) -> DataFrame:
    """Landed market records parsed to ``(payload, fetched_at, loaded_at)``.

    Those that don't parse go to the table ``raw_coins_markets_quarantine`` at ``location`` with their text.
    """
    return _ingested(spark, source_dir, MARKETS, location)


def ingest_raw_trending(spark: SparkSession, source_dir: str, location: str | None = None) -> DataFrame:
    """Landed trending polls parsed likewise; the quarantine table is ``raw_coins_trending_quarantine``."""
    return _ingested(spark, source_dir, TRENDING, location)


def quarantine_market_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged market rows breaking the not-null rules, with reasons.

    Clean rows are written to the staging table and quarantined rows to a side
    table (in a fresh folder under the checkpoint root); the side table is
    returned.
    """
    store = TableStore(spark, work_folder(spark, "quarantine_market_rows"))
    clean, quarantined = feed_reports.split_market_quarantine(stg_coins_markets(spark, source_dir))
    store.replace("stg_coins_markets", clean)
    store.replace("stg_coins_markets_quarantine", quarantined.select("coin_id", "fetched_at", "last_updated", "reason"))
    return store.read("stg_coins_markets_quarantine")


def quarantine_nft_money(spark: SparkSession, source_dir: str) -> DataFrame:
    """NFT rows with parsed money, bad money text set aside in a quarantine table instead of failing."""
    store = TableStore(spark, work_folder(spark, "quarantine_nft_money"))
    nfts = stg_trending_nfts(spark, source_dir)
    bad = trending_reports.nft_money_is_bad()
    store.replace("stg_trending_nfts_quarantine", nfts.where(bad))
    good = enriched.int_nfts_enriched(nfts.where(~bad)).drop("ingested_at")
    store.replace("int_nfts_enriched", good)
    return store.read("int_nfts_enriched")


# ------------------------------------------------------------------------ models
def coin_return_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Coins grouped by the shape of their daily return series."""
    return models.coin_return_clusters(stg_coins_markets(spark, source_dir))


def price_direction_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Held-out predictions of whether each coin's price rises by its next poll."""
    return models.price_direction_model(stg_coins_markets(spark, source_dir))


def trending_forecast(spark: SparkSession, source_dir: str, location: str | None = None) -> DataFrame:
    """Forecasts which coins trend on the next day; the score on unseen days goes to ``trending_forecast_score`` at ``location``."""
    envelopes = trending_envelopes(spark, source_dir)
    store = TableStore(spark, location or work_folder(spark, "trending_forecast"))
    days = forecast.trending_days(staging.stg_coins_trending(envelopes), envelopes, stg_coins_markets(spark, source_dir))
    scored, area = forecast.trending_forecast(days)
    store.replace("trending_forecast_score", spark.createDataFrame([(area,)], "area_under_roc double"))
    return scored
