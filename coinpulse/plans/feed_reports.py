"""Reports on the landed feeds and the poller: health, freshness, repeats, lateness, drift, quality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinpulse.functions.records import record_digest
from coinpulse.plans.staging import (
    MARKET_KEYS_READ,
    STG_COINS_MARKETS_SQL,
    STG_COINS_TRENDING_SQL,
    STG_TRENDING_CATEGORIES_SQL,
    STG_TRENDING_NFTS_SQL,
)
from coinpulse.sources.store import TableStore


def delay_seconds(loaded_at: Column, fetched_at: Column) -> Column:
    """Whole seconds, rounded down, from a zone-less UTC poll time to a load instant."""
    micros = F.unix_micros(loaded_at) - F.unix_micros(fetched_at.cast("timestamp"))
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")


def poll_health_daily(poll_log: DataFrame) -> DataFrame:
    """Per endpoint and UTC day: requests, failures by kind, retries, latency, bytes, items."""
    status = F.col("http_status")
    return (
        poll_log.groupBy("endpoint", F.to_date("fetched_at").alias("poll_date"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(status != 200).alias("failed"),
            F.count_if(status == 429).alias("rate_limited"),
            F.count_if(status == 500).alias("server_errors"),
            F.count_if(status == 504).alias("timeouts"),
            F.count_if(F.col("attempt") > 1).alias("retries"),
            F.avg("duration_ms").alias("mean_duration_ms"),
            F.max("duration_ms").alias("max_duration_ms"),
            F.sum("response_bytes").alias("total_bytes"),
            F.sum("item_count").cast("bigint").alias("items"),
        )
    )


def payload_key_drift(envelopes: DataFrame) -> DataFrame:
    """Every top-level payload key: rows holding it, JSON-null rows, first and last poll seen."""
    entries = envelopes.select(
        "fetched_at",
        F.explode(F.try_variant_get("v", "$", "map<string,variant>")).alias("json_key", "value"),
    )
    return (
        entries.groupBy("json_key")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.is_variant_null("value")).alias("null_rows"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
        .withColumn("read_by_staging", F.col("json_key").isin(MARKET_KEYS_READ))
    )


def lower_median(values: DataFrame, group: list[str], value: str, out: str) -> DataFrame:
    """Exact lower median (the value at position ceil(n/2)) of an integer column per group.

    Values are first counted per distinct value, so each group's task holds
    one row per distinct value rather than every row.
    """
    counts = values.groupBy(*group, value).agg(F.count(F.lit(1)).alias("__n"))
    w = Window.partitionBy(*group).orderBy(value)
    running = counts.select(
        *group, value,
        F.sum("__n").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("__upto"),
        F.sum("__n").over(Window.partitionBy(*group)).alias("__total"),
    )
    return (
        running.where(F.col("__upto") >= F.ceil(F.col("__total") / 2))
        .groupBy(*group)
        .agg(F.min(value).alias(out))
    )


def feed_freshness(feeds: DataFrame) -> DataFrame:
    """Per feed: newest poll time, newest load time, untimed rows and median landing delay.

    ``feeds`` has ``feed``, ``fetched_at`` and ``loaded_at`` for both feeds.
    """
    stats = feeds.groupBy("feed").agg(
        F.max("fetched_at").alias("latest_fetched_at"),
        F.max("loaded_at").alias("latest_loaded_at"),
        F.count_if(F.col("fetched_at").isNull()).alias("untimed_rows"),
    )
    delays = feeds.where(F.col("fetched_at").isNotNull()).select(
        "feed", delay_seconds(F.col("loaded_at"), F.col("fetched_at")).alias("delay")
    )
    median = lower_median(delays, ["feed"], "delay", "median_delay_seconds")
    return stats.join(median, ["feed"], "left")


def late_arrival_report(feeds: DataFrame) -> DataFrame:
    """Per feed and day: timed rows, rows that landed after a later poll had landed, worst delay.

    A row is late when some later poll of its feed landed strictly before it.
    That only needs, per poll, the earliest load of every later poll, joined
    back.  It is found in two levels so no task holds a feed's every poll: a
    running minimum over the later polls of the same day, and the minimum of
    all later days from a one-row-per-day table.
    """
    timed = feeds.where(F.col("fetched_at").isNotNull())
    per_poll = timed.groupBy("feed", "fetched_at").agg(F.min("loaded_at").alias("first_load")).withColumn(
        "poll_date", F.to_date("fetched_at")
    )
    later_in_day = Window.partitionBy("feed", "poll_date").orderBy(F.col("fetched_at").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    later_days = Window.partitionBy("feed").orderBy(F.col("poll_date").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    per_day = per_poll.groupBy("feed", "poll_date").agg(F.min("first_load").alias("day_first_load")).select(
        "feed", "poll_date", F.min("day_first_load").over(later_days).alias("later_days_first_load")
    )
    bound = per_poll.select(
        "feed", "fetched_at", "poll_date", F.min("first_load").over(later_in_day).alias("later_in_day")
    ).join(per_day, ["feed", "poll_date"]).select(
        "feed", "fetched_at", F.least("later_in_day", "later_days_first_load").alias("later_first_load")
    )
    flagged = timed.join(bound, ["feed", "fetched_at"]).withColumn(
        "late", F.coalesce(F.col("later_first_load") < F.col("loaded_at"), F.lit(False))
    )
    return flagged.groupBy("feed", F.to_date("fetched_at").alias("poll_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("late").alias("late_rows"),
        F.max(F.when(F.col("late"), delay_seconds(F.col("loaded_at"), F.col("fetched_at")))).alias("max_delay_seconds"),
    )


def raw_repeat_counts(raw: DataFrame, keys: DataFrame, feed: str) -> DataFrame:
    """One feed's repeat measures; ``keys`` holds its ``(item_id, fetched_at)`` keys, nulls allowed.

    Rows, landings and records come from one two-level aggregate over record
    digests: rows per (record, loaded_at), then landings per record.  The
    first level combines copies map-side, so a record landed very many times
    shrinks before any shuffle, and only digests move, never the JSON text.
    Each measure is keyed by the feed name, so the one-row results meet in
    ordinary equi-joins.
    """
    name = F.lit(feed).alias("feed")
    per_landing = (
        raw.select(record_digest("data", "meta").alias("record"), "loaded_at")
        .groupBy("record", "loaded_at").agg(F.count(F.lit(1)).alias("copies"))
    )
    per_record = per_landing.groupBy("record").agg(
        F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("landings")
    )
    totals = per_record.groupBy(name).agg(
        F.sum("copies").alias("total_rows"),
        F.sum("landings").alias("landings"),
        F.count(F.lit(1)).alias("records"),
    )
    repeated = (
        keys.where(F.col("item_id").isNotNull() & F.col("fetched_at").isNotNull())
        .groupBy("item_id", "fetched_at").count()
        .groupBy(name).agg(F.count_if(F.col("count") > 1).alias("repeated_keys"))
    )
    one = totals.join(repeated, "feed", "left")
    return one.select(
        "feed",
        F.col("total_rows").cast("bigint").alias("total_rows"),
        (F.col("total_rows") - F.coalesce(F.col("landings"), F.lit(0))).alias("exact_repeats"),
        (F.coalesce(F.col("landings"), F.lit(0)) - F.coalesce(F.col("records"), F.lit(0))).alias("relanded"),
        F.coalesce(F.col("repeated_keys"), F.lit(0)).alias("repeated_keys"),
    )


def poll_completeness(poll_log: DataFrame, markets_raw: DataFrame) -> DataFrame:
    """Each markets poll of the request log against the rows that landed for it."""
    requests = poll_log.where(F.col("endpoint") == "coins/markets").withColumn(
        "poll_at", F.col("fetched_at").cast("timestamp_ntz")
    )
    ok = requests.where(F.col("http_status") == 200)
    pages = requests.groupBy("poll_at", "page").agg(F.max((F.col("http_status") == 200).cast("int")).alias("ok"))
    per_poll = requests.groupBy("poll_at").agg(
        F.coalesce(F.sum(F.when(F.col("http_status") == 200, F.col("item_count"))), F.lit(0)).cast("bigint").alias("expected_items")
    )
    failed = pages.groupBy("poll_at").agg(F.count_if(F.col("ok") == 0).alias("pages_failed"))
    # Distinct landed records per request, counted by digest before the join,
    # so the join meets one row per request instead of every landed row.
    per_request = (
        markets_raw.select(
            record_digest("data", "meta").alias("record"),
            F.variant_get(F.try_parse_json("meta"), "$.request_id", "bigint").alias("request_id"),
        )
        .distinct()
        .groupBy("request_id").agg(F.count(F.lit(1)).alias("records"))
    )
    landed = (
        per_request.join(ok.select("request_id", "poll_at"), ["request_id"])
        .groupBy("poll_at").agg(F.sum("records").alias("landed_rows"))
    )
    return (
        per_poll.join(failed, ["poll_at"], "left")
        .join(landed, ["poll_at"], "left")
        .select(
            F.col("poll_at").alias("fetched_at"),
            "expected_items",
            F.coalesce("pages_failed", F.lit(0)).alias("pages_failed"),
            F.coalesce("landed_rows", F.lit(0)).cast("bigint").alias("landed_rows"),
        )
        .withColumn("complete", (F.col("pages_failed") == 0) & (F.col("landed_rows") == F.col("expected_items")))
    )


# The staging columns with not-null checks, per table.
NOT_NULL_CHECKS = [
    ("stg_coins_markets", ["coin_id", "current_price", "last_updated"]),
    ("stg_coins_trending", ["coin_id", "score"]),
    ("stg_trending_categories", ["category_id"]),
    ("stg_trending_nfts", ["nft_id"]),
]


NOT_NULL_REPORT_SCHEMA = "table_name string, column_name string, failures bigint, passed boolean"


def not_null_report(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table, column) check: null rows found and whether the check passed.

    Each table is read once by one aggregate; nothing is removed.  Checks of
    tables not given are left out.
    """
    parts = []
    for table, columns in NOT_NULL_CHECKS:
        if table not in tables:
            continue
        counts = tables[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
        stacked = counts.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("failures")) for c in columns
        ])).alias("r"))
        parts.append(stacked.select(F.lit(table).alias("table_name"), "r.column_name", "r.failures"))
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report.withColumn("passed", F.col("failures") == 0)


def stored_not_null_report(store: TableStore) -> DataFrame:
    """The not-null checks over the staging tables a refresh has stored (read only).

    Runs on its own after any full or incremental refresh; a staging table
    that has not been written yet is left out of the report, and a store with
    none of them gives an empty report.
    """
    tables = {t: store.read(t) for t, _ in NOT_NULL_CHECKS if store.exists(t)}
    if not tables:
        return store.spark.createDataFrame([], NOT_NULL_REPORT_SCHEMA)
    return not_null_report(tables)


# Columns whose nulls put a staged market row in quarantine, in reason order.
MARKET_QUARANTINE_COLUMNS = ["coin_id", "current_price", "last_updated", "fetched_at"]


def quarantine_reason(columns: list[str]) -> Column:
    """Comma-joined names of the listed columns that are null ('' when none are)."""
    return F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])


def split_market_quarantine(stg: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantined)`` staged market rows; quarantined rows carry a ``reason``."""
    reasoned = stg.withColumn("reason", quarantine_reason(MARKET_QUARANTINE_COLUMNS))
    clean = reasoned.where(F.col("reason") == "").drop("reason")
    quarantined = reasoned.where(F.col("reason") != "")
    return clean, quarantined


# ---------------------------------------------------------------------------
# DuckDB statements of the feed reports over views named as the landed tables.

_POLL_TIME = r"cast(regexp_replace(json_extract_string(meta, '$.fetched_at'), '(Z|[+-][0-9][0-9]:?[0-9][0-9])$', '') as timestamp)"

_FEEDS = f"""(
  select 'markets' as feed, {_POLL_TIME} as fetched_at, loaded_at from raw_coins_markets
  union all
  select 'trending' as feed, {_POLL_TIME} as fetched_at, loaded_at from raw_coins_trending
)"""

_DELAY = "cast(floor(epoch_us(loaded_at) / 1e6 - epoch_us(fetched_at) / 1e6) as bigint)"

POLL_HEALTH_DAILY_SQL = """
select endpoint, cast(fetched_at as date) as poll_date, count(*) as requests,
  count(*) filter (where http_status <> 200) as failed,
  count(*) filter (where http_status = 429) as rate_limited,
  count(*) filter (where http_status = 500) as server_errors,
  count(*) filter (where http_status = 504) as timeouts,
  count(*) filter (where attempt > 1) as retries,
  avg(duration_ms) as mean_duration_ms, max(duration_ms) as max_duration_ms,
  cast(sum(response_bytes) as bigint) as total_bytes, cast(sum(item_count) as bigint) as items
from poll_log group by 1, 2
"""

PAYLOAD_KEY_DRIFT_SQL = f"""
with k as (
  select {_POLL_TIME} as fetched_at, data, unnest(json_keys(data)) as json_key from raw_coins_markets
)
select json_key, count(*) as rows,
  count(*) filter (where json_type(data, '$."' || json_key || '"') = 'NULL') as null_rows,
  min(fetched_at) as first_seen, max(fetched_at) as last_seen,
  json_key in ({", ".join(f"'{k}'" for k in MARKET_KEYS_READ)}) as read_by_staging
from k group by json_key
"""

FEED_FRESHNESS_SQL = f"""
with f as (select * from {_FEEDS})
select feed, max(fetched_at) as latest_fetched_at, max(loaded_at) as latest_loaded_at,
  count(*) filter (where fetched_at is null) as untimed_rows,
  quantile_disc({_DELAY}, 0.5) filter (where fetched_at is not null) as median_delay_seconds
from f group by feed
"""

LATE_ARRIVAL_REPORT_SQL = f"""
with f as (select * from {_FEEDS} where fetched_at is not null),
flagged as (
  select f.*, exists (
    select 1 from f g where g.feed = f.feed and g.fetched_at > f.fetched_at and g.loaded_at < f.loaded_at
  ) as late
  from f
)
select feed, cast(fetched_at as date) as poll_date, count(*) as rows,
  count(*) filter (where late) as late_rows,
  max({_DELAY}) filter (where late) as max_delay_seconds
from flagged group by 1, 2
"""

RAW_REPEAT_REPORT_SQL = f"""
select 'markets' as feed, count(*) as total_rows,
  count(*) - (select count(*) from (select distinct data, meta, loaded_at from raw_coins_markets)) as exact_repeats,
  (select count(*) from (select distinct data, meta, loaded_at from raw_coins_markets))
    - (select count(*) from (select distinct data, meta from raw_coins_markets)) as relanded,
  (select count(*) from (
     select json_extract_string(data, '$.id') as id, {_POLL_TIME} as t from raw_coins_markets
     where json_extract_string(data, '$.id') is not null and {_POLL_TIME} is not null
     group by 1, 2 having count(*) > 1)) as repeated_keys
from raw_coins_markets
union all
select 'trending', count(*),
  count(*) - (select count(*) from (select distinct data, meta, loaded_at from raw_coins_trending)),
  (select count(*) from (select distinct data, meta, loaded_at from raw_coins_trending))
    - (select count(*) from (select distinct data, meta from raw_coins_trending)),
  (select count(*) from (
     select coin_id, fetched_at from ({STG_COINS_TRENDING_SQL})
     where coin_id is not null and fetched_at is not null group by 1, 2 having count(*) > 1))
from raw_coins_trending
"""

POLL_COMPLETENESS_SQL = """
with r as (select * from poll_log where endpoint = 'coins/markets'),
pages as (
  select fetched_at, page, bool_or(http_status = 200) as ok from r group by 1, 2
),
landed as (
  select r.fetched_at, count(*) as landed_rows
  from (select distinct data, meta from raw_coins_markets) m
  join r on r.http_status = 200
    and r.request_id = cast(json_extract_string(m.meta, '$.request_id') as bigint)
  group by 1
)
select cast(timezone('UTC', p.fetched_at) as timestamp) as fetched_at,
  p.expected_items, coalesce(f.pages_failed, 0) as pages_failed, coalesce(l.landed_rows, 0) as landed_rows,
  coalesce(f.pages_failed, 0) = 0 and coalesce(l.landed_rows, 0) = p.expected_items as complete
from (select fetched_at, coalesce(sum(item_count) filter (where http_status = 200), 0) as expected_items
      from r group by 1) p
left join (select fetched_at, count(*) filter (where not ok) as pages_failed from pages group by 1) f using (fetched_at)
left join landed l using (fetched_at)
"""

STAGING_NOT_NULL_REPORT_SQL = f"""
select *, failures = 0 as passed from (
select 'stg_coins_markets' as table_name, 'coin_id' as column_name, count(*) filter (where coin_id is null) as failures from ({STG_COINS_MARKETS_SQL})
union all select 'stg_coins_markets', 'current_price', count(*) filter (where current_price is null) from ({STG_COINS_MARKETS_SQL})
union all select 'stg_coins_markets', 'last_updated', count(*) filter (where last_updated is null) from ({STG_COINS_MARKETS_SQL})
union all select 'stg_coins_trending', 'coin_id', count(*) filter (where coin_id is null) from ({STG_COINS_TRENDING_SQL})
union all select 'stg_coins_trending', 'score', count(*) filter (where score is null) from ({STG_COINS_TRENDING_SQL})
union all select 'stg_trending_categories', 'category_id', count(*) filter (where category_id is null) from ({STG_TRENDING_CATEGORIES_SQL})
union all select 'stg_trending_nfts', 'nft_id', count(*) filter (where nft_id is null) from ({STG_TRENDING_NFTS_SQL})
)
"""

QUARANTINE_MARKET_ROWS_SQL = f"""
select coin_id, fetched_at, last_updated, reason from (
  select *, concat_ws(',',
    case when coin_id is null then 'coin_id' end,
    case when current_price is null then 'current_price' end,
    case when last_updated is null then 'last_updated' end,
    case when fetched_at is null then 'fetched_at' end) as reason
  from ({STG_COINS_MARKETS_SQL})
) where reason <> ''
"""
