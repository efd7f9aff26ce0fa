"""Incremental loading: high-water marks, late rows and the full pipeline refresh.

Every stored table keeps its own mark, the greatest ``fetched_at`` it holds.
An incremental run appends only upstream rows strictly newer than that mark,
so re-runs change nothing and a run that stopped part-way is finished by the
next one: each table catches up from its own mark.  Rows at or before the mark
(late landings, the missing pages of a half-loaded poll) and rows without a
poll time are skipped until a full refresh rebuilds everything.
"""

from __future__ import annotations

import datetime as dt
import functools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinpulse.plans import enriched, marts, staging
from coinpulse.session import configure, utc_now
from coinpulse.sources.store import TableStore

# Mark of a table that holds no timed row.
EPOCH = dt.datetime(1970, 1, 1)

STAGING_TABLES = ["stg_coins_markets", "stg_coins_trending", "stg_trending_nfts", "stg_trending_categories"]
ENRICHED_TABLES = ["int_coins_enriched", "int_trending_enriched", "int_nfts_enriched"]
MART_TABLES = ["mart_top_movers", "mart_trending_coins"]
# All stored tables in dependency order.
ALL_TABLES = STAGING_TABLES + ENRICHED_TABLES + MART_TABLES
# The stored tables each table is computed from, in build order.
UPSTREAM = {
    "stg_coins_markets": [],
    "stg_coins_trending": [],
    "stg_trending_nfts": [],
    "stg_trending_categories": [],
    "int_coins_enriched": ["stg_coins_markets"],
    "int_trending_enriched": ["stg_coins_trending"],
    "int_nfts_enriched": ["stg_trending_nfts"],
    "mart_top_movers": ["stg_coins_markets", "int_coins_enriched"],
    "mart_trending_coins": ["stg_coins_trending", "int_trending_enriched"],
}
# How far back a run looks first for the last stored rows of its coins.
RECENT = dt.timedelta(days=7)
# What a table does when its model's columns change; the others keep their stored columns.
SCHEMA_POLICIES = {"int_coins_enriched": "sync_all", "mart_top_movers": "sync_all", "mart_trending_coins": "sync_all"}


def newer_than(mark: dt.datetime | None) -> Column:
    """Rows strictly after the mark (the epoch when there is none); null poll times never pass.

    The mark goes in as text: a datetime literal would pass through the local time zone.
    """
    return F.col("fetched_at") > F.lit((mark or EPOCH).isoformat(sep=" ")).cast("timestamp_ntz")


def after_high_water_mark(rows: DataFrame, mark: dt.datetime | None) -> DataFrame:
    """Rows an incremental run takes: poll time strictly greater than the mark."""
    return rows.where(newer_than(mark))


def late_rows(rows: DataFrame, mark: dt.datetime | None) -> DataFrame:
    """Rows an incremental run skips, with a reason: 'no poll time' or 'late'."""
    skipped = rows.where(F.col("fetched_at").isNull() | ~newer_than(mark))
    return skipped.withColumn(
        "reason", F.when(F.col("fetched_at").isNull(), F.lit("no poll time")).otherwise(F.lit("late"))
    )


def with_columns(rows: DataFrame, columns: list[str]) -> DataFrame:
    """``rows`` with a null for each of ``columns`` that the table no longer has."""
    return rows.withColumns({c: F.lit(None).cast("string") for c in columns if c not in rows.columns})


class Refresh:
    """One run of the pipeline over a table store.

    ``full`` rebuilds every selected table from all raw rows, replacing earlier
    contents; otherwise each table appends the upstream rows newer than its own
    mark. One run timestamp stamps every staging and enriched row; the marts
    inherit theirs.

    ``revise`` is for models under change: it gets a table's name and the rows its
    model made and returns them with the new columns. Each table then follows its
    schema policy (``SCHEMA_POLICIES``), which is settled before anything is written.
    """

    def __init__(self, store: TableStore, run_ts: dt.datetime | None = None, full: bool = False,
                 revise: Callable[[str, DataFrame], DataFrame] | None = None):
        configure(store.spark)
        self.store = store
        self.run_ts = run_ts or utc_now()
        self.full = full
        self.revise = revise or (lambda table, rows: rows)

    # -- helpers --------------------------------------------------------------
    def _incremental(self, table: str) -> bool:
        return not self.full and self.store.exists(table)

    def _write(self, table: str, rows: DataFrame) -> None:
        rows = self.revise(table, rows)
        if self._incremental(table):
            self.store.append(table, rows, SCHEMA_POLICIES.get(table, "ignore"))
        else:
            self.store.replace(table, rows)

    def _upstream(self, upstream: str, table: str) -> DataFrame | None:
        """Stored upstream rows newer than ``table``'s mark (all of them on a full build), or None if there are none."""
        if not self._incremental(table):
            return self.store.read(upstream)
        mark = self.store.mark(table) or EPOCH
        if (self.store.mark(upstream) or EPOCH) <= mark:
            return None
        return after_high_water_mark(self.store.read(upstream, since=mark), mark)

    # -- tables ---------------------------------------------------------------
    def stg_coins_markets(self, markets_raw: DataFrame) -> None:
        table = "stg_coins_markets"
        env = staging.parse_envelope(markets_raw)
        if self._incremental(table):
            env = after_high_water_mark(env, self.store.mark(table))
        self._write(table, staging.stg_coins_markets(env, self.run_ts))

    def stg_trending(self, table: str, trending_raw: DataFrame) -> None:
        env = staging.parse_envelope(trending_raw)
        if self._incremental(table):
            env = after_high_water_mark(env, self.store.mark(table))
        self._write(table, staging.stg_trending_list(env, table, self.run_ts))

    def int_coins_enriched(self) -> None:
        """Appends new enriched rows, each coin's first one seeded with the coin's last stored price."""
        table = "int_coins_enriched"
        upstream = self._upstream("stg_coins_markets", table)
        if upstream is None:
            return
        base = enriched.fill_market_defaults(upstream, self.run_ts)
        if self._incremental(table):
            self._write(table, enriched.int_coins_enriched_increment(base, self._history_of(base)))
        else:
            self._write(table, enriched.add_price_changes(enriched.with_previous_price(base)))

    def _history_of(self, base: DataFrame) -> DataFrame:
        """Stored rows that hold the last one of every coin in ``base``.

        Nearly all coins were polled lately, so the latest dates are enough. All of
        history is read only for coins that they lack: new ones, and those that come back.
        """
        recent = self._history(since=(self.store.mark("int_coins_enriched") or EPOCH) - RECENT)
        known = recent.select(F.col("coin_id").alias("known_id")).distinct()
        absent = base.select("coin_id").distinct().join(known, F.col("coin_id").eqNullSafe(F.col("known_id")), "left_anti")
        absent = absent.select(F.col("coin_id").alias("absent_id"))
        if absent.isEmpty():
            return recent
        older = self._history().join(absent, F.col("coin_id").eqNullSafe(F.col("absent_id")), "left_semi")
        return recent.unionByName(older)

    def _history(self, since: dt.datetime | None = None) -> DataFrame:
        """The columns that previous prices need; a rank stored under another type is read as a whole number."""
        stored = with_columns(self.store.read("int_coins_enriched", since=since), enriched.COIN_ORDER)
        return stored.select("coin_id", *enriched.COIN_ORDER).withColumn("market_cap_rank", F.col("market_cap_rank").cast("bigint"))

    def int_trending_enriched(self) -> None:
        table = "int_trending_enriched"
        upstream = self._upstream("stg_coins_trending", table)
        if upstream is not None:
            self._write(table, enriched.int_trending_enriched(upstream, self.run_ts))

    def int_nfts_enriched(self) -> None:
        table = "int_nfts_enriched"
        upstream = self._upstream("stg_trending_nfts", table)
        if upstream is not None:
            self._write(table, enriched.int_nfts_enriched(upstream, self.run_ts))

    def mart_top_movers(self, keep_lists: bool = False) -> None:
        """Ranks the latest poll of the stored enriched table and merges the list into the stored ones.

        Only the date of the latest poll is read and written. A full refresh leaves
        just this list, unless ``keep_lists`` asks for the earlier ones to stay.
        """
        latest = self.store.mark("int_coins_enriched")
        source = with_columns(self.store.read("int_coins_enriched", since=latest), marts.TOP_MOVERS_COLUMNS)
        ranked = self.revise("mart_top_movers", marts.mart_top_movers(source))
        if (self.full and not keep_lists) or not self.store.exists("mart_top_movers"):
            self.store.replace("mart_top_movers", ranked)
        else:
            self.store.upsert("mart_top_movers", ranked, marts.TOP_MOVERS_KEY, SCHEMA_POLICIES["mart_top_movers"], match_nulls=True)

    def mart_trending_coins(self) -> None:
        table = "mart_trending_coins"
        upstream = self._upstream("int_trending_enriched", table)
        if upstream is not None:
            self._write(table, marts.mart_trending_coins(upstream))

    # -- the whole run --------------------------------------------------------
    def run(self, markets_raw: DataFrame | None, trending_raw: DataFrame | None,
            tables: list[str] | None = None) -> DataFrame:
        """Builds ``tables`` (default: all nine) in dependency order; returns row counts."""
        wanted = set(tables or ALL_TABLES)
        for table in ALL_TABLES:
            if table not in wanted:
                continue
            if table == "stg_coins_markets":
                self.stg_coins_markets(markets_raw)
            elif table in STAGING_TABLES:
                self.stg_trending(table, trending_raw)
            else:
                getattr(self, table)()
        return table_counts(self.store)


def table_counts(store: TableStore, tables: list[str] | None = None) -> DataFrame:
    """``(table_name, row_count)`` of the stored tables."""
    rows = [(t, store.row_count(t)) for t in (tables or ALL_TABLES) if store.exists(t)]
    return store.spark.createDataFrame(rows, "table_name string, row_count bigint")


def column_report(store: TableStore, tables: list[str] | None = None) -> DataFrame:
    """One row per stored table and column: its type, the table's rows, and those where it isn't null."""
    parts = []
    for table in tables or ALL_TABLES:
        rows = store.read(table)
        counts = rows.agg(F.count("*").alias("row_count"), F.array(*[F.count(c) for c in rows.columns]).alias("filled"))
        named = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(kind).alias("column_type")) for c, kind in rows.dtypes])
        columns = counts.select("row_count", F.explode(F.arrays_zip(named.alias("named"), "filled")).alias("c"))
        parts.append(columns.select(
            F.lit(table).alias("table_name"), "c.named.column_name", "c.named.column_type", "row_count", F.col("c.filled").alias("filled_rows")
        ))
    return functools.reduce(DataFrame.unionByName, parts)


def refresh_all(store: TableStore, markets_raw: DataFrame, trending_raw: DataFrame,
                run_ts: dt.datetime | None = None, full: bool = False,
                tables: list[str] | None = None, revise: Callable[[str, DataFrame], DataFrame] | None = None) -> DataFrame:
    """Bring all nine tables up to date (or rebuild them with ``full``); returns row counts."""
    return Refresh(store, run_ts, full, revise).run(markets_raw, trending_raw, tables)


def refresh_table(store: TableStore, markets_raw: DataFrame, trending_raw: DataFrame, table: str,
                  run_ts: dt.datetime | None = None, full: bool = False) -> DataFrame:
    """Bring one table and the stored tables it is computed from up to date; returns its stored rows."""
    refresh_all(store, markets_raw, trending_raw, run_ts, full, tables=[*UPSTREAM[table], table])
    return store.read(table)
