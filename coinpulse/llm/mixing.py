"""Mix sources to target weights: capped water-filling, then whole and fractional repetitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinpulse.llm.tables import keep, lookup, read_table

#: The weights that sources get in name order, over and over.
WEIGHTS = (5.0, 2.0, 1.0)
#: No source is repeated more often than this.
MAX_EPOCHS = 3


def word_count(text: Column) -> Column:
    """Words of a text, split at ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Share the size of all sources out by weight, none above ``max_epochs`` times its own size.

    ``sizes`` has one row per source (``source``, ``source_size``). Filling works
    like water in vessels: with sources in the order in which they fill up, the
    first that still has room at the common level sets that level for the rest.
    """
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    vessels = sizes.withColumn("weight", F.get(cycle, (F.row_number().over(by_name) - 1) % len(weights)))
    vessels = vessels.withColumn("cap", F.lit(float(max_epochs)) * F.col("source_size"))
    fills = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, onward = fills.rowsBetween(Window.unboundedPreceding, -1), fills.rowsBetween(0, Window.unboundedFollowing)
    everywhere = fills.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everywhere) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    vessels = vessels.withColumn("level", F.when(F.col("cap") > level * F.col("weight"), level))
    vessels = vessels.withColumn("level", F.first("level", ignorenulls=True).over(everywhere))
    share = F.coalesce(F.least("cap", F.col("level") * F.col("weight")), F.col("cap"))
    return vessels.select("source", "source_size", share.alias("target"))


def mixing_plan(parts: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Per source: its target, how often each document is taken whole, and which get one more copy.

    ``parts`` has ``source``, ``size`` and a seeded hash ``draw`` per document.
    What a target leaves after whole repetitions is filled with documents in hash
    order up to ``last_draw``, the document that lands nearest the target. The
    sums per leading 16 hash bits find the place; only the few documents that
    share those bits are then sorted.
    """
    cells = parts.groupBy("source", F.shiftright("draw", 48).alias("cell")).agg(F.sum("size").alias("cell_size"))
    targets = source_targets(cells.groupBy("source").agg(F.sum("cell_size").alias("source_size")), weights, max_epochs)
    size = F.col("source_size")
    epochs = F.when(size > 0, F.floor(F.col("target") / size + 1e-9)).otherwise(0)
    targets = targets.withColumn("whole", F.least(epochs, F.lit(max_epochs)).cast("int"))
    targets = keep(targets.withColumn("rest", F.greatest(F.col("target") - F.col("whole") * size, F.lit(0.0))))

    def same(a: DataFrame, b: DataFrame, *more: str) -> Column:
        on = a["source"].eqNullSafe(b["source"])
        for column in more:
            on = on & (a[column] == b[column])
        return on

    upto = Window.partitionBy("source").orderBy("cell").rowsBetween(Window.unboundedPreceding, 0)
    sums = cells.withColumn("upto", F.sum("cell_size").over(upto))
    edge = sums.join(targets, same(sums, targets)).where("rest > 0 and upto >= rest")
    edge = edge.groupBy(sums["source"]).agg(
        F.min_by(F.struct("cell", (F.col("rest") - F.col("upto") + F.col("cell_size")).alias("room")), "cell").alias("edge")
    ).select("source", "edge.*")
    inside = parts.withColumn("cell", F.shiftright("draw", 48))
    order = Window.partitionBy("source").orderBy("draw").rowsBetween(Window.unboundedPreceding, 0)
    near = inside.join(edge, same(inside, edge, "cell")).select(inside["source"], inside["cell"], "draw", "size", "room")
    near = near.withColumn("middle", F.sum("size").over(order) - F.col("size") / 2)
    last = near.groupBy("source", "cell").agg(F.max(F.when(F.col("middle") <= F.col("room"), F.col("draw"))).alias("found"))
    last = last.select("source", F.coalesce("found", F.shiftleft("cell", 48) - 1).alias("last_draw"))
    return targets.join(last, same(targets, last), "left").select(
        targets["source"], "source_size", "target", "whole", "last_draw"
    )


def mix_sources(
    docs: DataFrame, id_column: str = "doc_id", weights: Sequence[float] = WEIGHTS, max_epochs: int = MAX_EPOCHS, seed: int = 17, sizes: DataFrame | None = None
) -> DataFrame:
    """Documents with ``mix_source_size``, ``mix_target`` and ``mix_copies``, the times the mix takes each.

    Source totals cover every document. Null sources are one source, the last by
    name; empty texts have size 0 and follow their source's hash order like any
    other; repeated rows draw alike. An empty table gives an empty result. The
    texts are never shuffled: the plan has a row per source and is joined to them.
    """
    draw = F.xxhash64(F.lit(seed), F.col(id_column))
    parts = sizes if sizes is not None else keep(docs.select("source", word_count(F.col("text")).alias("size"), draw.alias("draw")))
    plan = lookup(keep(mixing_plan(parts, weights, max_epochs)))
    plan = plan.select(F.struct("*").alias("_mix"))
    joined = docs.join(plan, docs["source"].eqNullSafe(plan["_mix"]["source"]))
    copies = F.col("_mix.whole") + F.coalesce(draw <= F.col("_mix.last_draw"), F.lit(False)).cast("int")
    added = {"mix_source_size": F.col("_mix.source_size"), "mix_target": F.col("_mix.target"), "mix_copies": copies}
    return joined.withColumns(added).drop("_mix")


def source_mix(spark, source_dir: str) -> DataFrame:
    """How many words the training mix takes from each document, next to its source's size and target."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    docs = keep(docs)
    parts = docs.select("source", "size", F.xxhash64(F.lit(17), F.col("doc_id")).alias("draw"))
    mixed = mix_sources(docs, seed=17, sizes=parts)
    return mixed.select(
        "doc_id", "size", F.col("mix_source_size").alias("source_size"), F.col("mix_target").alias("target"),
        (F.col("size") * F.col("mix_copies")).alias("taken"),
    )
