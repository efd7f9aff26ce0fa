"""Small helpers the training-data operators share: schemas, checkpoints, checked broadcasts, numbering."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coinpulse.session import checkpoint_root, work_folder

#: Rows up to which a lookup side may be broadcast: at a hundred bytes a row, 10 MB.
BROADCAST_ROWS = 100_000


def read_table(spark, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def field_like(df: DataFrame, column: str, name: str | None = None) -> T.StructField:
    """A schema field of the type that ``column`` has in ``df``."""
    return T.StructField(name or column, df.schema[column].dataType)


#: Lets Spark remove a query's shuffle files when the query ends, not when the driver next collects garbage.
SHUFFLES_END = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have the DataFrames made and run inside leave no shuffle files behind, for results that are stored or collected."""
    before = spark.conf.get(SHUFFLES_END, "false")
    spark.conf.set(SHUFFLES_END, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLES_END, before)


def keep(df: DataFrame) -> DataFrame:
    """Store a result that several later steps read in ``spark.checkpoint.dir``.

    The files outlive any executor, so a lost one costs no second pass over the texts.
    """
    checkpoint_root(df.sparkSession)
    with short_lived_shuffles(df.sparkSession):
        return df.select("*").checkpoint()


def keep_packed(df: DataFrame) -> DataFrame:
    """Store a large result as ``keep`` does, but as a Parquet table, which takes a fraction of the disk."""
    spark = df.sparkSession
    path = work_folder(spark, "kept")
    with short_lived_shuffles(spark):
        df.select("*").write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def lookup(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored side for broadcast only if it was counted to be small; else Spark shuffles."""
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df


def numbered(df: DataFrame, groups: Sequence[str], order: Column, tie: Sequence[str], name: str) -> DataFrame:
    """Number the rows of each group from 0 in hash order, without one task per group.

    ``order`` is a 64-bit hash. Its leading bits cut a group into up to 4096
    shards; rows are numbered within their shard and start after the rows of
    earlier shards, so that a group with most of the table still spreads out.
    """
    cut = df.withColumn("_order", order).withColumn("_shard", F.shiftright("_order", 52))
    keys = [*groups, "_shard"]
    sizes = cut.groupBy(*keys).agg(F.count("*").alias("_rows"))
    before = Window.partitionBy(*groups).orderBy("_shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*keys, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy(*keys).orderBy("_order", *tie)
    placed = cut.withColumn("_row", F.row_number().over(within) - 1).join(starts, keys)
    return placed.withColumn(name, F.col("_start") + F.col("_row")).drop("_order", "_shard", "_row", "_start")


def first_by_hash(df: DataFrame, order: Column, rows: int) -> DataFrame:
    """The ``rows`` rows with the smallest ``order``, a 64-bit hash of the row.

    Rows that can hardly be among them are dropped first, so that tasks send about twice
    as many rows as are wanted, however many tasks there are.
    """
    total = df.count()
    ordered = df.withColumn("_order", order)
    if total > 2 * rows:
        ordered = ordered.where(F.col("_order") < int(-(2**63) + 2**64 * 2 * rows / total))
    return ordered.orderBy("_order").limit(rows).drop("_order")
