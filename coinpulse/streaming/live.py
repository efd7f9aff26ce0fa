"""Reports that stay current while rows stream in.

Each micro-batch is filed by poll date, and the report's rows of just those dates
are made anew from all that is stored for them. So late rows revise their date, a
replayed batch changes nothing, and a run rereads a few dates, not history.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coinpulse.operators.ranking import top_k_per_group
from coinpulse.plans import enriched, marts, staging
from coinpulse.plans.market_reports import poll_order
from coinpulse.sources.store import TableStore


def keep_current(raw: DataFrame, store: TableStore, checkpoint: str, table: str,
                 prepare: Callable[[DataFrame], DataFrame], report: Callable[[DataFrame], DataFrame]) -> StreamingQuery:
    """Start a query that keeps ``table`` equal to ``report`` over all rows streamed so far.

    ``prepare`` turns landed rows into those that the report reads, which are kept in
    ``<table>_rows``. Both have a ``fetched_at``, and no report row may depend on
    rows of another date. Rows without a poll time are kept but don't count.
    """
    rows_table = f"{table}_rows"

    def take(batch: DataFrame, batch_id: int) -> None:
        store.append_batch(rows_table, prepare(batch), checkpoint, batch_id)
        taken = store.read_batch(rows_table, checkpoint, batch_id).where("fetched_at is not null")
        dates = [r[0] for r in taken.select(F.to_date("fetched_at")).distinct().collect()]
        if dates or not store.exists(table):
            store.overwrite_dates(table, report(store.read_dates(rows_table, dates)))

    return raw.writeStream.foreachBatch(take).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def market_rows(raw: DataFrame) -> DataFrame:
    """What the leaderboards need of landed market records; a missing change counts as 0."""
    staged = staging.stg_coins_markets(staging.parse_envelope(raw))
    change = F.coalesce("price_change_pct_24h", F.lit(0.0)).alias("price_change_pct_24h")
    return staged.select("fetched_at", "coin_id", change, "current_price", "last_updated")


def top_movers(rows: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` greatest 24h gainers of every poll."""
    ranked = top_k_per_group(rows, ["fetched_at"], poll_order("price_change_pct_24h"), k, "mover_rank")
    return ranked.select("fetched_at", "mover_rank", "coin_id", "price_change_pct_24h", "current_price")


def trending_rows(raw: DataFrame) -> DataFrame:
    """What the daily KPIs need of landed trending polls."""
    rows = enriched.int_trending_enriched(staging.stg_coins_trending(staging.parse_envelope(raw)))
    return rows.select("fetched_at", "coin_id", "rank_position", "current_price_usd", "market_cap_usd", "total_volume_usd")


def daily_kpis(rows: DataFrame) -> DataFrame:
    """The trending KPIs of each date, filed at its midnight."""
    return marts.daily_trending_summary(rows).withColumn("fetched_at", F.col("trend_date").cast("timestamp_ntz"))
