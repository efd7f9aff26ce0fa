"""Adding skipped and older polls to the stored market tables, with the previous prices that they change."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinpulse.plans import enriched, staging
from coinpulse.session import checkpoint_root, configure, utc_now
from coinpulse.sources.raw import ingest_raw
from coinpulse.sources.store import TableStore

QUARANTINE = "raw_coins_markets_quarantine"


def _missing(whole: DataFrame, stored: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Rows of ``whole`` that ``stored`` lacks, apart from the run timestamp; a repeated row counts each time."""
    columns = [c for c in whole.columns if c != "ingested_at"]
    missing = whole.select(columns).exceptAll(stored.select(columns))
    return missing.select(*columns, staging.run_stamp(run_ts)).select(whole.columns).checkpoint()


def dates_to_correct(stored: DataFrame, added: DataFrame) -> list[dt.date | None]:
    """The dates of added rows, and for each coin the next date on which it has rows.

    No other row can have an added row before it. None stands for rows without a poll
    time, which follow all others.
    """
    days = stored.select("coin_id", F.to_date("fetched_at").alias("day"), F.lit(False).alias("added"))
    days = days.unionByName(added.select("coin_id", F.to_date("fetched_at").alias("day"), F.lit(True).alias("added")))
    days = days.groupBy("coin_id", "day").agg(F.max("added").alias("added"))
    following = F.lead(F.struct("day")).over(Window.partitionBy("coin_id").orderBy(F.col("day").asc_nulls_last()))
    touched = days.select("added", F.array_compact(F.array(F.struct("day"), following)).alias("days")).where("added")
    return [r[0] for r in touched.select(F.explode("days").alias("d")).select("d.day").distinct().collect()]


def add_enriched(store: TableStore, staged: DataFrame, compared: DataFrame, run_ts: dt.datetime) -> None:
    """Add the ``staged`` rows that ``compared``, a part of ``int_coins_enriched``, lacks, and correct the rows after them."""
    added = _missing(enriched.fill_market_defaults(staged, run_ts), compared, run_ts)
    if not added.isEmpty():
        stored = store.read("int_coins_enriched")
        rows = stored.select(added.columns).unionByName(added)
        dates = dates_to_correct(stored, added)
        store.overwrite_dates("int_coins_enriched", enriched.add_price_changes(enriched.with_previous_price(rows, dates)))


def backfill_market_history(store: TableStore, landed: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """Bring ``stg_coins_markets`` and ``int_coins_enriched`` up to all ``landed`` records; returns the latter.

    Incremental runs skip rows that landed after a later poll, and never see polls
    from before the feed began. This adds what is missing, whenever it was polled, and
    corrects the previous price of each stored row that an added row now precedes.
    Only dates with such rows are written anew. Records that don't parse go to a
    quarantine table with their text. Each table is compared with the one that it is
    made from, so a run that stopped is finished by the next, and another run changes nothing.
    """
    configure(store.spark)
    checkpoint_root(store.spark)
    run_ts = run_ts or utc_now()
    clean, broken = ingest_raw(landed)
    store.replace(QUARANTINE, broken)
    whole = staging.stg_coins_markets(clean.withColumnRenamed("payload", "v"), run_ts)
    missing = _missing(whole, store.read("stg_coins_markets"), run_ts)
    if not missing.isEmpty():
        store.append("stg_coins_markets", missing)

    add_enriched(store, store.read("stg_coins_markets"), store.read("int_coins_enriched"), run_ts)
    return store.read("int_coins_enriched")
