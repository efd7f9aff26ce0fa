"""The pipeline's stored tables: Parquet folders, partitioned by the date of the poll.

A table is the folder ``<root>/<table>``; any Spark session can read it with
``spark.read.parquet``. Rows with a ``fetched_at`` are filed under
``fetch_date=<date>`` (those without a poll time under Hive's default
partition), so that a report reads only the dates it asks for and an upsert
rewrites only the dates it touches. ``fetch_date`` belongs to the layout: tables are
returned without it.

One writer at a time. A write that fails while its rows are being computed
changes nothing.
"""

from __future__ import annotations

import datetime as dt
import zlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from coinpulse.operators.merge import align_stored, upsert
from coinpulse.operators.sequence import on_dates
from coinpulse.session import checkpoint_root

MARK_COLUMN = "fetched_at"
DATE_COLUMN = "fetch_date"
BATCH_COLUMN = "stream_batch"
LAYOUT = (DATE_COLUMN, BATCH_COLUMN)


def _batch_name(checkpoint: str, batch_id: int) -> str:
    return f"{zlib.crc32(checkpoint.encode()):08x}-{batch_id}"


class TableStore:
    """The stored tables under one root folder that the caller names."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._schemas: dict[str, StructType] = {}  # of tables this store has seen

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    # ---------------------------------------------------------------- reads
    def _files(self, table: str) -> DataFrame | None:
        """The table with its layout columns, or None if it was never written."""
        if table not in self._schemas:
            try:
                found = self.spark.read.parquet(self.path(table)).schema
            except AnalysisException as err:
                if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                    return None
                raise
            kinds = {DATE_COLUMN: DateType(), BATCH_COLUMN: StringType()}
            self._schemas[table] = StructType([StructField(f.name, kinds.get(f.name, f.dataType)) for f in found])
        return self.spark.read.schema(self._schemas[table]).parquet(self.path(table))

    def exists(self, table: str) -> bool:
        return self._files(table) is not None

    def filed(self, table: str) -> DataFrame:
        """The table's rows with the ``fetch_date`` they are filed under, if they have poll times."""
        files = self._files(table)
        if files is None:
            raise KeyError(f"table {table!r} has not been written under {self.root}")
        return files.drop(BATCH_COLUMN)

    def schema(self, table: str) -> StructType:
        return self.read(table).schema

    def read_dates(self, table: str, dates: list[dt.date | None]) -> DataFrame:
        """The rows filed under ``dates``; None stands for those without a poll time."""
        return self.filed(table).where(on_dates(DATE_COLUMN, dates)).drop(DATE_COLUMN)

    def read(self, table: str, since: dt.datetime | None = None) -> DataFrame:
        """The table's rows; with ``since``, only those filed under its date or a later one."""
        files = self.filed(table)
        if since is not None:
            files = files.where(F.col(DATE_COLUMN) >= F.lit(since.date().isoformat()).cast("date"))
        return files.drop(DATE_COLUMN)

    def mark(self, table: str, without: tuple[str, int] | None = None) -> dt.datetime | None:
        """The table's high-water mark: its greatest stored ``fetched_at``, read from the last date that has one.

        ``without`` names a micro-batch, by checkpoint and id, whose rows don't count.
        """
        files = self._files(table)
        if without is not None:
            files = files.where(F.col(BATCH_COLUMN) != _batch_name(*without))
        last = files.agg(F.max(DATE_COLUMN)).first()[0]
        return None if last is None else files.where(F.col(DATE_COLUMN) == F.lit(last)).agg(F.max(MARK_COLUMN)).first()[0]

    def row_count(self, table: str) -> int:
        return self.read(table).count()

    # --------------------------------------------------------------- writes
    def _write(self, table: str, rows: DataFrame, mode: str, overwrite: str = "dynamic", batch: str | None = None) -> None:
        by = []
        if MARK_COLUMN in rows.columns:
            rows, by = rows.withColumn(DATE_COLUMN, F.to_date(MARK_COLUMN)), [DATE_COLUMN]
        if batch is not None:
            rows, by = rows.withColumn(BATCH_COLUMN, F.lit(batch)), [*by, BATCH_COLUMN]
        writer = rows.write.mode(mode).option("partitionOverwriteMode", overwrite)
        writer.partitionBy(*by).parquet(self.path(table)) if by else writer.parquet(self.path(table))

    def _keep_columns(self, table: str, schema: StructType, batch: str | None = None) -> None:
        """Give a table without rows a file that names its columns."""
        if not self.exists(table):
            empty = self.spark.createDataFrame([], schema)
            folder = f"/{DATE_COLUMN}=__HIVE_DEFAULT_PARTITION__" if MARK_COLUMN in schema.names else ""
            folder += f"/{BATCH_COLUMN}={batch}" if batch else ""
            empty.coalesce(1).write.mode("append").parquet(self.path(table) + folder)

    def replace(self, table: str, rows: DataFrame) -> None:
        """Make ``rows`` the table's whole contents. They are computed in full before the old ones go."""
        if self.exists(table):
            checkpoint_root(self.spark)
            rows = rows.checkpoint()
        self._write(table, rows, "overwrite", "static")
        self._schemas.pop(table, None)
        self._keep_columns(table, rows.schema)

    def append(self, table: str, rows: DataFrame, policy: str = "ignore") -> None:
        """Add rows. If their columns aren't the stored ones, ``policy`` decides on the table's.

        The policy is applied before anything is written. Only if it changes the
        stored columns is the whole table written anew.
        """
        if self.exists(table):
            stored = self.read(table)
            before, rows = align_stored(stored, rows, [], policy)
            if before.schema.simpleString() != stored.schema.simpleString():
                return self.replace(table, before.unionByName(rows))
        self._write(table, rows, "append")
        self._keep_columns(table, rows.schema)

    def append_batch(self, table: str, rows: DataFrame, checkpoint: str, batch_id: int) -> None:
        """Add one micro-batch of the stream with this ``checkpoint``; a batch that is replayed replaces itself."""
        batch = _batch_name(checkpoint, batch_id)
        self._write(table, rows, "overwrite", batch=batch)
        self._keep_columns(table, rows.schema, batch)

    def read_batch(self, table: str, checkpoint: str, batch_id: int) -> DataFrame:
        """The rows that ``append_batch`` stored for this micro-batch."""
        return self._files(table).where(F.col(BATCH_COLUMN) == _batch_name(checkpoint, batch_id)).drop(*LAYOUT)

    def overwrite_dates(self, table: str, rows: DataFrame) -> None:
        """Replace the dates that ``rows`` have rows for; other dates keep their files.

        ``rows`` may be computed from the table itself: old files go once the new ones are written.
        """
        self._write(table, rows, "overwrite")
        self._keep_columns(table, rows.schema)

    def upsert(self, table: str, batch: DataFrame, keys: list[str], policy: str = "ignore", match_nulls: bool = False) -> None:
        """Merge ``batch`` on ``keys`` under a schema ``policy``.

        If the stored columns stay as they are and the poll time is part of the key, only
        the dates of the batch are read and written, else the whole table.
        """
        if not self.exists(table):
            return self.replace(table, batch)
        stored = self.filed(table)
        before, now = align_stored(stored.drop(DATE_COLUMN), batch, keys, policy)
        if MARK_COLUMN not in keys or before.schema.simpleString() != stored.drop(DATE_COLUMN).schema.simpleString():
            return self.replace(table, upsert(before, now, keys, match_nulls))
        dates = [r[0] for r in now.select(F.to_date(MARK_COLUMN)).distinct().collect()]
        touched = self.read_dates(table, dates).select(*before.columns)
        self.overwrite_dates(table, upsert(touched, now, keys, match_nulls))
