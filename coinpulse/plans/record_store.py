"""Every landed record of the feeds, kept once, already parsed and filed by poll date.

Reports can read fields of the stored VARIANT values for the dates they need,
instead of parsing the landed JSON text of the whole history again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinpulse.functions.json_fields import json_field, parse_payload
from coinpulse.functions.records import record_digest
from coinpulse.session import checkpoint_root, configure
from coinpulse.sources.raw import is_object
from coinpulse.sources.store import TableStore

RECORDS = "landed_records"
QUARANTINE = "landed_records_quarantine"
COLUMNS = ["feed", "payload", "meta", "fetched_at", "first_loaded_at", "last_loaded_at", "copies"]
KEY = ["feed", "record"]


def _landings(first: str, last: str, copies: Column) -> list[Column]:
    return [F.min(first).alias("first_loaded_at"), F.max(last).alias("last_loaded_at"), copies.alias("copies")]


def add_records(store: TableStore, feeds: dict[str, DataFrame]) -> None:
    """Add newly landed rows, given by feed name, to the table ``landed_records``.

    Two records are the same if their feed, ``data`` and ``meta`` are equal byte for
    byte; ``copies`` counts how often one landed. Only the poll dates of the new
    records are rewritten, so each landed row must be given in one run only. Records
    that aren't JSON objects go to ``landed_records_quarantine`` with their text, once for each run.
    """
    configure(store.spark)
    checkpoint_root(store.spark)
    landed = reduce(DataFrame.unionByName, [raw.withColumn("feed", F.lit(feed)) for feed, raw in feeds.items()])
    once = landed.groupBy("feed", record_digest("data", "meta").alias("record")).agg(
        F.any_value("data").alias("data"), F.any_value("meta").alias("meta_text"),
        *_landings("loaded_at", "loaded_at", F.count("*")),
    )
    parsed = once.select("*", parse_payload(F.col("data")).alias("payload"), parse_payload(F.col("meta_text")).alias("meta")).checkpoint()
    whole = is_object(F.col("payload")) & is_object(F.col("meta"))
    broken = parsed.where(~whole).select("feed", "data", F.col("meta_text").alias("meta"), *COLUMNS[-3:])
    store.append(QUARANTINE, broken)

    new = parsed.where(whole).select(*KEY, "payload", "meta", json_field(F.col("meta"), "$.fetched_at", "timestamp_ntz").alias("fetched_at"), *COLUMNS[-3:])
    if store.exists(RECORDS):
        dates = [r[0] for r in new.select(F.to_date("fetched_at")).distinct().collect()]
        same = [F.any_value(c).alias(c) for c in ("payload", "meta", "fetched_at")]
        new = store.read_dates(RECORDS, dates).unionByName(new).groupBy(*KEY).agg(
            *same, *_landings("first_loaded_at", "last_loaded_at", F.sum("copies"))
        )
    # Few files a date, but as many as its size needs.
    by_date = new.withColumn("day", F.to_date("fetched_at")).hint("rebalance", "day").drop("day")
    store.overwrite_dates(RECORDS, by_date)


def stored_records(store: TableStore) -> DataFrame:
    """The stored records of all feeds."""
    return store.read(RECORDS).select(*COLUMNS)
