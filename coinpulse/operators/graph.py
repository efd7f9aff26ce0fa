"""Connected components of an undirected graph held as an edge DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinpulse.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """``(id, component)``: each vertex labelled with the smallest id it can reach.

    ``edges`` has ``src`` and ``dst`` in both directions.  Minimum labels are
    propagated along edges with joins and a grouped minimum until no label
    changes.  Each round also takes over the label of the vertex that a label
    names, so long chains settle in few rounds.  Each
    round's labels are checkpointed to the shared checkpoint folder so the
    plan stays short and a lost executor only replays one round.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    labels = edges.select(F.col("src").alias("id")).distinct().withColumn("component", F.col("id"))
    labels = labels.checkpoint()
    while True:
        offered = edges.join(labels, edges.src == labels.id).select(
            F.col("dst").alias("id"), F.col("component")
        )
        updated = (
            labels.unionByName(offered)
            .groupBy("id")
            .agg(F.min("component").alias("component"))
        )
        ahead = labels.select(F.col("id").alias("component"), F.col("component").alias("further"))
        updated = updated.join(ahead, "component").select("id", F.least("component", "further").alias("component")).checkpoint()
        changed = (
            updated.alias("n").join(labels.alias("o"), "id")
            .where(F.col("n.component") != F.col("o.component"))
            .count()
        )
        labels = updated
        if changed == 0:
            return labels
