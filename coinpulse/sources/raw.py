"""Landed raw feeds, read with declared schemas (nothing is inferred).

Each feed is a Parquet table of ``data`` (JSON text of the payload), ``meta``
(JSON text holding ``fetched_at``, the poll time) and ``loaded_at`` (when the
loader appended the row).  The markets feed lands one row per coin per poll;
the trending feed lands one row per whole poll with ``coins``, ``nfts`` and
``categories`` lists.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinpulse.functions.json_fields import parse_payload, poll_time

MARKETS = "raw_coins_markets"
TRENDING = "raw_coins_trending"
ARCHIVE = "raw_markets_archive"
POLL_LOG = "poll_log"

RAW_SCHEMA = "data string, meta string, loaded_at timestamp"

POLL_LOG_SCHEMA = (
    "request_id bigint, endpoint string, fetched_at timestamp, requested_at timestamp, "
    "page int, per_page int, attempt int, http_status int, item_count int, "
    "response_bytes bigint, duration_ms int, error string"
)


def _table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, source_dir: str, feed: str) -> DataFrame:
    """The landed rows of one raw feed (``raw_coins_markets`` or ``raw_coins_trending``)."""
    return spark.read.schema(RAW_SCHEMA).parquet(_table_path(source_dir, feed))


def read_poll_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """The poller's request log: one row per API request, retries included."""
    return spark.read.schema(POLL_LOG_SCHEMA).parquet(_table_path(source_dir, POLL_LOG))


def utc_instant(value: dt.datetime | str) -> Column:
    """A UTC instant literal, independent of the session time zone."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value.astimezone(dt.timezone.utc))


def landed_before(raw: DataFrame, instant: dt.datetime | str) -> DataFrame:
    """Rows the loader had appended before ``instant``: what a run at that time sees."""
    return raw.where(F.col("loaded_at") < utc_instant(instant))


def filed_by(raw: DataFrame, day: Column, column: str, path: str) -> DataFrame:
    """The landed rows, written once to the new folder ``path`` and filed under their date ``day``, which is added as ``column``.

    Runs that each need a few dates then read only those, not the whole feed every time.
    """
    raw.withColumn(column, day).write.partitionBy(column).parquet(path)
    return raw.sparkSession.read.schema(f"{RAW_SCHEMA}, {column} date").parquet(path)


def with_poll_time(raw: DataFrame) -> DataFrame:
    """Adds ``fetched_at``: ``meta.fetched_at`` as wall-clock UTC, null when absent."""
    return raw.withColumn("fetched_at", poll_time(F.col("meta")))


def is_object(value: Column) -> Column:
    """True when a VARIANT holds a JSON object (false for null, arrays and scalars)."""
    return F.try_variant_get(value, "$", "map<string,variant>").isNotNull()


def is_record() -> Column:
    """Whether ``data`` and ``meta`` of a landed row are both JSON objects."""
    return is_object(parse_payload(F.col("data"))) & is_object(parse_payload(F.col("meta")))


def ingest_raw(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse landed records into ``(payload VARIANT, fetched_at, loaded_at)``.

    Returns ``(parsed, quarantined)``.  A record whose ``data`` or ``meta`` is
    not valid JSON, holds a duplicate key, or is not a JSON object goes to the
    quarantine output with its original text instead of failing the job.
    """
    parsed = raw.select(
        parse_payload(F.col("data")).alias("payload"),
        parse_payload(F.col("meta")).alias("meta_v"),
        "data",
        "meta",
        "loaded_at",
    )
    good = is_object(F.col("payload")) & is_object(F.col("meta_v"))
    clean = parsed.where(good).select(
        "payload",
        F.variant_get("meta_v", "$.fetched_at", "timestamp_ntz").alias("fetched_at"),
        "loaded_at",
    )
    quarantined = parsed.where(~good).select("data", "meta", "loaded_at")
    return clean, quarantined
