"""Approximate nearest neighbours by inner product: stable projections, a kd-tree, a chi-square stop."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coinpulse.llm.tables import first_by_hash, keep, read_table


def chi_square_quantile(probability: float, freedom: int) -> float:
    """The value below which a chi-square sum of an even number of squares stays with that probability."""
    low, high = 0.0, 1000.0
    for _ in range(80):
        x = (low + high) / 2
        below = 1 - math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(freedom // 2))
        low, high = (x, high) if below < probability else (low, x)
    return high


class ProjectedTree:
    """Random projections to a few dimensions, and a kd-tree of the projected points.

    Points get one more component, which brings all to the length of the longest,
    and queries that length; then the nearest point has the largest inner product.
    A Gaussian projection multiplies squared distances by a chi-square variable,
    whatever the data.
    """

    def __init__(self, sample: np.ndarray, longest: float, leaves: int, dimensions: int = 8, seed: int = 11):
        self.longest = longest
        self.directions = np.random.default_rng(seed).normal(size=(sample.shape[1] + 1, dimensions))
        self.depth = max(0, math.ceil(math.log2(max(1, min(leaves, len(sample) // 16)))))
        self.axis = np.zeros(2**self.depth, np.int64)
        self.split = np.zeros(2**self.depth)
        parts = {1: self.project(sample)}
        for node in range(1, 2**self.depth):
            points = parts.pop(node)
            if len(points):
                self.axis[node] = np.ptp(points, axis=0).argmax()
                self.split[node] = np.median(points[:, self.axis[node]])
            right = points[:, self.axis[node]] > self.split[node]
            parts[2 * node], parts[2 * node + 1] = points[~right], points[right]

    def project(self, points: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.longest**2 - (points**2).sum(axis=1), 0))
        return np.column_stack([points, rest]) @ self.directions

    def project_queries(self, queries: np.ndarray) -> np.ndarray:
        return queries * (self.longest / np.linalg.norm(queries, axis=1))[:, None] @ self.directions[:-1]

    def leaf(self, projected: np.ndarray) -> np.ndarray:
        node = np.ones(len(projected), np.int64)
        for _ in range(self.depth):
            node = 2 * node + (projected[np.arange(len(node)), self.axis[node]] > self.split[node])
        return node

    def squared_distance(self, queries: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """What inner products with the queries are as squared distances."""
        return 2 * self.longest**2 - 2 * self.longest * scores / np.linalg.norm(queries, axis=1)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def _gap(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance of each point from a box."""
    return (np.maximum(np.maximum(low - points, points - high), 0) ** 2).sum(axis=1)


def usable_vectors(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Rows (``id``, ``vector``) whose vector has only finite components, not all 0, and the usual length."""
    size = F.size("vector")
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector")).where("id is not null and vector is not null")
    rows = rows.where(~bad & F.exists("vector", lambda x: x != 0))
    usual = rows.groupBy(size.alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.where(size == (usual["size"] if usual else 0))


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 20,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    confidence: float = 0.97,
    leaf_rows: int = 2048,
    sample_rows: int = 20_000,
) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each query, not counting its own id.

    Each query first searches the tree leaf it falls into. The k-th distance found
    there sets how far to go on: further leaves are read until their projected
    distance is so large that, by the chi-square distribution, a nearer neighbour
    in them has a probability under ``1 - confidence``. Leaves that are close in
    the tree stand on one shelf, which a task searches leaf by leaf while the k-th
    distance shrinks. Scores are exact inner products in double precision.

    The tree's splits come from up to ``sample_rows`` vectors drawn by hash; every
    vector is indexed. Equal vectors are one point with its ``k + 1`` smallest ids,
    which is all a result can use of them. Null, zero and non-finite vectors, and
    those of another length than most, take no part. Ties go to the smaller id.
    A query row given twice counts once. Without queries or vectors the result is empty.

    Returns ``query_id``, ``rank`` (from 1), the neighbour's id and ``score``.
    """
    usable = keep(usable_vectors(vectors, id_column, vector_column))
    copies = Window.partitionBy("vector").orderBy("id")
    few = usable.distinct().withColumn("nth", F.row_number().over(copies)).where(F.col("nth") <= k + 1)
    points = few.groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids"))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    totals = usable.agg(F.count("*").alias("rows"), F.max(norm).alias("longest")).first()
    sample = first_by_hash(usable, F.xxhash64(F.lit(7), "id"), sample_rows).select("vector").toPandas()["vector"]
    sample = np.array([np.asarray(v, float) for v in sample]).reshape(len(sample), -1) if len(sample) else np.zeros((0, 1))
    tree = ProjectedTree(sample, totals["longest"] or 1.0, math.ceil(totals["rows"] / leaf_rows))
    shared = usable.sparkSession.sparkContext.broadcast(tree)
    # A task gets a shelf of leaves of about this many rows, or a block of a leaf that is larger, and a part of the queries.
    task_rows, mean_leaf = 16 * leaf_rows, max(1, totals["rows"] / 2**tree.depth)
    shelf_leaves = 2 ** max(0, math.floor(math.log2(task_rows / mean_leaf)))
    n_blocks = math.ceil(mean_leaf / task_rows)
    id_type, vector_type = usable.schema["id"].dataType, usable.schema["vector"].dataType

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            projected = shared.value.project(_matrix(batch.column(0))) if len(batch) else np.zeros((0, 1))
            yield pa.RecordBatch.from_arrays([pa.array(shared.value.leaf(projected)), pa.array(list(projected), pa.list_(pa.float64())), *batch.columns], ["leaf", "projected", "vector", "ids"])

    placed = T.StructType([*T.StructType.fromDDL("leaf long, projected array<double>"), T.StructField("vector", vector_type), T.StructField("ids", T.ArrayType(id_type))])
    index = points.mapInArrow(place, placed).withColumn("block", F.pmod(F.xxhash64("ids"), F.lit(n_blocks)))
    index = keep(index)
    edges = index.select("leaf", F.posexplode("projected").alias("axis", "at")).groupBy("leaf", "axis").agg(F.min("at").alias("low"), F.max("at").alias("high"))
    boxes = edges.orderBy("leaf", "axis").toPandas()
    leaves = boxes["leaf"].unique()
    low, high = (boxes[c].to_numpy().reshape(len(leaves), tree.directions.shape[1]) for c in ("low", "high"))
    box_of = shared.value, leaves, low, high, chi_square_quantile(confidence, tree.directions.shape[1])
    boxes = usable.sparkSession.sparkContext.broadcast(box_of)

    asked = usable_vectors(queries, id_column, vector_column).distinct()
    n_parts = max(1, math.ceil(asked.count() / 8192))

    def home(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = shared.value.leaf(shared.value.project_queries(_matrix(batch.column(1)))) if len(batch) else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf)], ["id", "vector", "leaf"])

    query_fields = [T.StructField("id", id_type), T.StructField("vector", vector_type)]
    asked = keep(asked.mapInArrow(home, T.StructType([*query_fields, T.StructField("leaf", T.LongType())])))

    def search(wanted: pa.Table, held: pa.Table) -> pa.Table:
        """The best points of one block for each query in it, with as many ties as there are."""
        names = ["query_id", "ids", "score"]
        out = [pa.table([wanted["id"].slice(0, 0), held["ids"].slice(0, 0), pa.array([], pa.float64())], names=names)]
        if len(wanted) and len(held):
            stored = _matrix(held["vector"].combine_chunks())
            for first in range(0, len(wanted), 512):
                part = wanted.slice(first, 512)
                scores = _matrix(part["vector"].combine_chunks()) @ stored.T
                least = np.partition(scores, -min(k + 1, scores.shape[1]), axis=1)[:, -min(k + 1, scores.shape[1])]
                query, point = np.nonzero(scores >= least[:, None])
                out.append(pa.table([part["id"].take(query), held["ids"].take(point), pa.array(scores[query, point])], names=names))
        return pa.concat_tables(out)

    def search_shelf(wanted: pa.Table, held: pa.Table) -> pa.Table:
        """The best points of a shelf for each query sent to it, without those of the query's own leaf."""
        names = ["query_id", "ids", "score"]
        out = [pa.table([wanted["id"].slice(0, 0), held["ids"].slice(0, 0), pa.array([], pa.float64())], names=names)]
        if not len(wanted) or not len(held):
            return out[0]
        tree, leaves, low, high, limit = boxes.value
        stored, leaf_of = _matrix(held["vector"].combine_chunks()), held["leaf"].to_numpy()
        rows_of = {leaf: np.flatnonzero(leaf_of == leaf) for leaf in np.unique(leaf_of)}
        for first in range(0, len(wanted), 512):
            part = wanted.slice(first, 512)
            vectors, homes = _matrix(part["vector"].combine_chunks()), part["home"].to_numpy()
            least = np.nan_to_num(part["reached"].to_numpy().astype(float), nan=-np.inf)
            best, at, hits = np.full((len(part), k + 1), -np.inf), tree.project_queries(vectors), []
            gaps = {leaf: _gap(at, low[i], high[i]) for leaf, i in zip(leaves, range(len(leaves))) if leaf in rows_of}
            for leaf in sorted(gaps, key=lambda leaf: gaps[leaf].mean()):
                bound = limit * np.maximum(tree.squared_distance(vectors, least), 0)
                go = np.flatnonzero((gaps[leaf] <= bound) & ((homes != leaf) | part["block"].to_numpy().astype(bool)))
                scores = vectors[go] @ stored[rows_of[leaf]].T
                top = np.sort(np.concatenate([best[go], scores], axis=1), axis=1)[:, -k - 1 :]
                best[go], least[go] = top, np.maximum(least[go], top[:, 0])
                query, point = np.nonzero(scores >= least[go][:, None])
                hits.append((go[query], rows_of[leaf][point], scores[query, point]))
            query, point, score = (np.concatenate(x) for x in zip(*hits))
            kept = score >= least[query]
            out.append(pa.table([part["id"].take(query[kept]), held["ids"].take(point[kept]), pa.array(score[kept])], names=names))
        return pa.concat_tables(out)

    found = T.StructType([T.StructField("query_id", id_type), T.StructField("ids", T.ArrayType(id_type)), T.StructField("score", T.DoubleType())])
    near = asked.groupBy("leaf").cogroup(index.where("block = 0").groupBy("leaf")).applyInArrow(search, found)
    near = keep(near)
    # Each row stands for as many neighbours as it has ids, the query's own aside.
    best = Window.partitionBy("query_id").orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, 0)
    reach = near.withColumn("held", F.sum(F.size(F.array_remove("ids", F.col("query_id")))).over(best)).where(F.col("held") >= k)
    reach = reach.groupBy(F.col("query_id").alias("id")).agg(F.max("score").alias("reached"))

    def onward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, leaves, low, high, limit = boxes.value
        for batch in batches:
            if not len(batch):
                continue
            vectors, reached = _matrix(batch.column(1)), batch.column(3).to_numpy(zero_copy_only=False).astype(float)
            at = tree.project_queries(vectors)
            bound = np.where(np.isnan(reached), np.inf, limit * np.maximum(tree.squared_distance(vectors, reached), 0))
            for first in range(0, len(batch), 1024):
                some = slice(first, first + 1024)
                gap = sum(np.maximum(np.maximum(low[:, d] - at[some, d, None], at[some, d, None] - high[:, d]), 0) ** 2 for d in range(at.shape[1]))
                query, leaf = np.nonzero(gap <= bound[some, None])
                query, shelf = np.unique(np.stack([query + first, leaves[leaf] // shelf_leaves], axis=1), axis=0).T
                yield pa.RecordBatch.from_arrays([*(column.take(pa.array(query)) for column in batch.columns), pa.array(shelf)], ["id", "vector", "home", "reached", "shelf"])

    visits = asked.join(reach, "id", "left").select("id", "vector", "leaf", "reached")
    visits = visits.mapInArrow(onward, T.StructType([*query_fields, *T.StructType.fromDDL("home long, reached double, shelf long")]))
    visits = visits.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_blocks - 1).cast("long"))))
    visits = visits.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(n_parts)))
    shelves = index.drop("projected").withColumn("shelf", F.floor(F.col("leaf") / shelf_leaves))
    shelves = shelves.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_parts - 1).cast("long"))))
    keys = ["shelf", "block", "part"]
    far = visits.groupBy(*keys).cogroup(shelves.groupBy(*keys)).applyInArrow(search_shelf, found)

    ranked = near.unionByName(far).select("query_id", F.explode("ids").alias(id_column), "score").where(F.col(id_column) != F.col("query_id"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), id_column)
    return ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", id_column, "score")


def nearest_vectors(spark, source_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, searched among all."""
    vectors = read_table(spark, source_dir, "embeddings")
    return nearest_neighbours(vectors.where("vec_id % 20 = 0"), vectors)
