"""Continuous staging: each micro-batch of landed rows is typed and appended.

The stream's own checkpoint replaces the high-water mark, so late rows are
staged too.  Each micro-batch has files of its own in the tables: a batch replayed
after a restart replaces them, so no row is lost or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from coinpulse.plans import staging
from coinpulse.plans.incremental import STAGING_TABLES
from coinpulse.session import utc_now
from coinpulse.sources.store import TableStore

TRENDING_STAGING = [t for t in STAGING_TABLES if t != "stg_coins_markets"]


def stage_markets(raw: DataFrame, store: TableStore, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Start a query appending each batch of landed market rows to ``stg_coins_markets``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        staged = staging.stg_coins_markets(staging.parse_envelope(batch), utc_now())
        store.append_batch("stg_coins_markets", staged, checkpoint, batch_id)

    writer = raw.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def stage_trending(raw: DataFrame, store: TableStore, checkpoint: str,
                   available_now: bool = True) -> StreamingQuery:
    """Start a query flattening each batch of trending polls into the three staging tables.

    The batch is parsed once and kept in memory while the three tables are
    written from it, so the stream is read once.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        run_ts = utc_now()
        envelopes = staging.parse_envelope(batch).persist()
        try:
            for table in TRENDING_STAGING:
                rows = staging.stg_trending_list(envelopes, table, run_ts)
                store.append_batch(table, rows, checkpoint, batch_id)
        finally:
            envelopes.unpersist()

    writer = raw.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
