"""Runs that take each landed record once, late ones included, and keep the tables equal to a full rebuild.

The high-water marks of ``plans.incremental`` skip late rows. Here each run gets
just the records that landed since the last one, from a file stream that
remembers which files it has read, and rewrites the dates that they touch.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinpulse.plans import enriched, marts, staging
from coinpulse.plans.backfill import add_enriched
from coinpulse.plans.incremental import ALL_TABLES, STAGING_TABLES, UPSTREAM, newer_than
from coinpulse.session import checkpoint_root, configure, utc_now
from coinpulse.sources.raw import MARKETS, TRENDING, ingest_raw
from coinpulse.sources.store import TableStore


def take_landed(store: TableStore, landed: dict[str, DataFrame], source: str, batch_id: int, run_ts: dt.datetime | None = None) -> dict[str, int]:
    """Bring all nine tables up to the records of one batch; returns how many late rows each table got.

    ``landed`` has the new records of the two raw feeds. ``source`` and ``batch_id``
    name the batch: one that is taken again replaces itself. A row is late if it has no poll
    time, or none after all that its table held before. ``mart_top_movers`` gets
    the leaderboard of the latest poll then known, in place of any earlier list of that poll.
    """
    configure(store.spark)
    checkpoint_root(store.spark)
    run_ts = run_ts or utc_now()
    clean = {}
    for feed in (MARKETS, TRENDING):
        clean[feed], broken = ingest_raw(landed[feed])
        store.append_batch(f"{feed}_quarantine", broken, source, batch_id)

    late, dates = {}, {}

    def stage(table: str) -> None:
        markets = table == "stg_coins_markets"
        envelopes = clean[MARKETS if markets else TRENDING].withColumnRenamed("payload", "v")
        rows = staging.stg_coins_markets(envelopes, run_ts) if markets else staging.stg_trending_list(envelopes, table, run_ts)
        before = store.mark(table, without=(source, batch_id)) if store.exists(table) else None
        store.append_batch(table, rows, source, batch_id)
        is_late = F.lit(False) if before is None else ~F.coalesce(newer_than(before), F.lit(False))
        taken = store.read_batch(table, source, batch_id).agg(F.count_if(is_late), F.collect_set(F.struct(F.to_date("fetched_at")))).first()
        late[table], dates[table] = taken[0], [d[0] for d in taken[1]]

    def derive(table: str, model: Callable[[DataFrame], DataFrame]) -> None:
        """Make the touched dates of ``table`` anew from the table before it."""
        upstream, touched = UPSTREAM[table][-1], dates[UPSTREAM[table][0]]
        if not store.exists(table):
            store.replace(table, model(store.read(upstream)))
        elif touched:
            store.overwrite_dates(table, model(store.read_dates(upstream, touched)))

    def trending_coins() -> None:
        derive("int_trending_enriched", lambda rows: enriched.int_trending_enriched(rows, run_ts))
        derive("mart_trending_coins", marts.mart_trending_coins)

    # Tables that don't depend on each other are written at the same time.
    with ThreadPoolExecutor(len(STAGING_TABLES)) as pool:
        list(pool.map(stage, STAGING_TABLES))
        chains = [
            pool.submit(_enrich_markets, store, dates["stg_coins_markets"], run_ts),
            pool.submit(trending_coins),
            pool.submit(derive, "int_nfts_enriched", lambda rows: enriched.int_nfts_enriched(rows, run_ts)),
        ]
        for chain in chains:
            chain.result()

    latest = store.mark("int_coins_enriched")
    if latest is not None:
        store.upsert("mart_top_movers", marts.mart_top_movers(store.read("int_coins_enriched", since=latest)), ["fetched_at"])
    return late | {table: late[UPSTREAM[table][0]] for table in ALL_TABLES if UPSTREAM[table] and table != "mart_top_movers"}


def _enrich_markets(store: TableStore, dates: list[dt.date | None], run_ts: dt.datetime) -> None:
    table = "int_coins_enriched"
    if not store.exists(table):
        store.replace(table, enriched.int_coins_enriched(store.read("stg_coins_markets"), run_ts))
    elif dates:
        add_enriched(store, store.read_dates("stg_coins_markets", dates), store.read_dates(table, dates), run_ts)
