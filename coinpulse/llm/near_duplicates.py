"""Near-duplicate texts: weighted signatures from hashed darts, banded joining, exact checks, classes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coinpulse.llm.tables import field_like, keep, lookup, read_table
from coinpulse.llm.words import Block, blocks, mix

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: 16 bands of 4 coordinates miss a pair of similarity 0.8 about twice in 10,000.
BANDS, BAND_ROWS = 16, 4
#: What splits a large group: 48 longer bands, which miss such a pair as rarely.
FINE_BANDS, FINE_ROWS = 48, 8
#: Texts of a group are compared in lists of about this many.
LIST_TEXTS = 64

_COORDINATE, _HEIGHT, _GAP = (np.uint64(x) for x in (0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3))


def _uniform(x: np.ndarray) -> np.ndarray:
    """Hashes as numbers in (0, 1]."""
    return ((x >> np.uint64(11)).astype(float) + 1) * 2.0**-53


def dart_signatures(rows: np.ndarray, elements: np.ndarray, weights: np.ndarray, size: int, coordinates: int) -> np.ndarray:
    """Weighted minimum-hash signatures of ``size`` sets; two agree in a coordinate as often as the sets are similar.

    Every element owns a strip of the plane, as high as its weight, with time
    running along it. Darts hit the plane at one per unit of area, at places that
    depend on the element alone. Each dart carries a coordinate, and the earliest
    dart in a set's strips decides that coordinate. Sets with much weight fill all
    coordinates early, so each set only looks at its darts up to a time that
    usually suffices; sets with a coordinate left look on twice as far.

    Strips are cut at heights 1, 2, 4, ...: a larger weight adds darts and keeps
    those it had. ``rows`` says which set an element is in.
    """
    signature = np.zeros(size * coordinates, np.uint64)
    weight = np.bincount(rows, weights=weights, minlength=size)
    horizon = coordinates * (np.log(coordinates) + 3) / np.maximum(weight, 1e-300)
    open_sets = weight > 0
    levels = int(np.ceil(np.log2(max(1.0, weights.max(initial=1.0))))) + 1
    while open_sets.any():
        earliest = np.full(size * coordinates, np.inf)
        thrown = []
        for level in range(levels):
            low, high = (0.0, 1.0) if level == 0 else (2.0 ** (level - 1), 2.0**level)
            at = np.flatnonzero(open_sets[rows] & (weights > low))
            key = mix(elements[at] ^ mix(np.full(1, level + 1, np.uint64)))
            time, end = np.zeros(len(at)), horizon[rows[at]]
            while len(at):
                key = mix(key + _GAP)
                time = time - np.log(_uniform(key)) / (high - low)
                near = time <= end
                at, key, time, end = at[near], key[near], time[near], end[near]
                inside = low + _uniform(mix(key ^ _HEIGHT)) * (high - low) <= weights[at] if levels > 1 else slice(None)
                coordinate = (mix(key[inside] ^ _COORDINATE) % np.uint64(coordinates)).astype(np.int64)
                slot = rows[at[inside]] * coordinates + coordinate
                np.minimum.at(earliest, slot, time[inside])
                thrown.append((slot, time[inside], key[inside]))
        for slot, time, key in thrown:
            first = time == earliest[slot]
            signature[slot[first]] = key[first]
        open_sets = open_sets & np.isinf(earliest).reshape(size, coordinates).any(axis=1)
        horizon = horizon * 2
    return signature.reshape(size, coordinates)


def _elements(block: Block, count_repeats: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text row, hash and weight of the word runs of a block."""
    rows, hashes = block.shingles(SHINGLE_WORDS)
    if not count_repeats:  # an element given twice throws the same darts twice
        return rows, hashes, np.ones(len(rows))
    pairs, counts = np.unique(np.stack([rows.astype(np.uint64), hashes], 1), axis=0, return_counts=True)
    return pairs[:, 0].astype(np.int64), pairs[:, 1], counts.astype(float)


def _band_keys(sketch: np.ndarray, bands: int) -> np.ndarray:
    """One hash for each of the equal parts that ``bands`` cuts every sketch into."""
    parts = sketch.reshape(len(sketch), bands, sketch.shape[1] // bands).astype(np.uint64)
    key = np.broadcast_to(mix(np.arange(1, bands + 1, dtype=np.uint64)), parts.shape[:2])
    for k in range(parts.shape[2]):
        key = mix(key ^ parts[:, :, k])
    return key


def text_signatures(docs: DataFrame, id_column: str = "doc_id", count_repeats: bool = False) -> DataFrame:
    """Per text: a 128-bit digest of its words (``one``, ``two``), its number of elements (``mass``), the hashes of its bands and its ``sketch``.

    The sketch holds 16 bits of each coordinate, and the bands are made from it, so
    sketches alone tell which bands two texts share. Texts without a word have a
    null digest and no bands.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            masses, digests, bands, empty = [np.zeros(0, np.int64)], [np.zeros((0, 2), np.uint64)], [np.zeros((0, BANDS), np.uint64)], [np.zeros(0, bool)]
            sketches = []
            for block in blocks(batch.column(1)):
                rows, elements, weights = _elements(block, count_repeats)
                signature = dart_signatures(rows, elements, weights, block.size, BANDS * BAND_ROWS)
                once = np.unique(mix(elements ^ mix(rows.astype(np.uint64) + np.uint64(1))), return_index=True)[1]
                masses.append(np.bincount(rows[once], weights[once], block.size).astype(np.int64))
                sketch = signature.astype(np.uint16)
                sketches.extend(row.tobytes() for row in sketch)
                bands.append(_band_keys(sketch, BANDS))
                first = np.cumsum(block.word_counts) - block.word_counts
                place = (np.arange(len(block.rows)) - first[block.rows]).astype(np.uint64)
                digest = np.zeros((block.size, 2), np.uint64)
                for i, salt in enumerate((_HEIGHT, _GAP)):
                    sums = np.append(np.uint64(0), np.cumsum(mix(block.word_hashes ^ mix(place + salt))))
                    digest[:, i] = sums[first + block.word_counts] - sums[first]
                digests.append(digest)
                empty.append(block.word_counts == 0)
            digest, band, none = np.concatenate(digests), np.concatenate(bands).view(np.int64), np.concatenate(empty)
            halves = [pa.array(half.view(np.int64), mask=none) for half in digest.T.copy()]
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(np.where(none, 0, BANDS))), pa.int32()), pa.array(band[~none].ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0), *halves, pa.array(np.concatenate(masses)), lists, pa.array(sketches, pa.binary())], [id_column, "one", "two", "mass", "bands", "sketch"])

    schema = T.StructType([field_like(docs, id_column), *T.StructType.fromDDL("one long, two long, mass long, bands array<long>, sketch binary")])
    return docs.select(id_column, "text").mapInArrow(sign, schema)


def fine_bands(texts: DataFrame, draw: int, count_repeats: bool = False) -> DataFrame:
    """Hashes of ``FINE_BANDS`` bands (``more``) of each text (``id``, ``text``), from darts that no other ``draw`` throws."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salt = mix(np.full(1, draw, np.uint64))
        for batch in batches:
            bands = [np.zeros((0, FINE_BANDS), np.uint64)]
            for block in blocks(batch.column(1)):
                rows, elements, weights = _elements(block, count_repeats)
                signature = dart_signatures(rows, mix(elements ^ salt), weights, block.size, FINE_BANDS * FINE_ROWS)
                bands.append(_band_keys(signature, FINE_BANDS))
            keys = np.concatenate(bands).view(np.int64)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1) * FINE_BANDS, pa.int32()), pa.array(keys.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], ["id", "more"])

    return texts.select("id", "text").mapInArrow(sign, T.StructType([texts.schema["id"], *T.StructType.fromDDL("more array<long>")]))


def _similarities(left: pa.Array, right: pa.Array, count_repeats: bool) -> np.ndarray:
    """Jaccard similarity of the word runs of each pair of texts."""
    out = np.zeros(len(left))
    step = 64
    for first in range(0, len(left), step):
        rows, hashes, weights, side = [], [], [], []
        for which, texts in enumerate((left, right)):
            for block in blocks(texts.slice(first, step)):
                row, element, weight = _elements(block, count_repeats)
                rows.append(row + block.first), hashes.append(element), weights.append(weight)
                side.append(np.full(len(row), which, bool))
        rows, hashes, weights, side = map(np.concatenate, (rows, hashes, weights, side))
        keys = mix(hashes ^ mix(rows.astype(np.uint64) + np.uint64(1)))
        distinct, at = np.unique(keys, return_inverse=True)
        has = np.zeros((2, len(distinct)))
        has[side.astype(int), at] = weights
        row_of = np.zeros(len(distinct), np.int64)
        row_of[at] = rows
        n = min(step, len(left) - first)
        both, either = (np.bincount(row_of, weights=w, minlength=n) for w in (has.min(axis=0), has.max(axis=0)))
        out[first : first + n] = both / np.maximum(either, 1)
    return out


def verified(pairs: DataFrame, texts: DataFrame, similarity: float = SIMILARITY, count_repeats: bool = False) -> DataFrame:
    """The pairs (``a``, ``b``) whose whole texts (``id``, ``text``) are similar enough."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = pa.array(_similarities(batch.column(2), batch.column(3), count_repeats) >= similarity)
            yield pa.RecordBatch.from_arrays([batch.column(i).filter(near) for i in (0, 1)], ["a", "b"])

    left, right = (texts.select(F.col("id").alias(side), F.col("text").alias(f"text_{side}")) for side in "ab")
    joined = pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b")
    return joined.mapInArrow(check, T.StructType([pairs.schema["a"], pairs.schema["b"]]))


def components(edges: DataFrame) -> DataFrame:
    """Connected components of undirected edges (``a``, ``b``): each node's ``id`` and smallest reachable ``label``.

    Every round hangs the larger neighbours of a node, then the smaller ones, on
    its smallest neighbour. Edges never become more, and the rounds grow with the
    logarithm of the longest chain.
    """
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    def state(found: DataFrame):
        return found.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    edges = keep(edges)
    before = state(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        edges = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        hung = edges.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = keep(hung.unionByName(least.select("a", F.col("m").alias("b"))).distinct())
        after = state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("id"), F.col("b").alias("label"))


def _pairs(texts: DataFrame, partner: str) -> DataFrame:
    """Distinct pairs of the texts in ``id`` and ``partner``, the smaller id first."""
    return texts.where(F.col("id") != F.col(partner)).select(F.least("id", partner).alias("a"), F.greatest("id", partner).alias("b")).distinct()


def _likely_pairs(lists: DataFrame, similarity: float, closest: bool) -> DataFrame:
    """Pairs of texts of different classes whose sketches agree as often as similar texts' do.

    A row of ``lists`` holds two lists of texts of one group. With ``closest``, each
    text of the left list gets only its best partner in the right one. A pair that
    shares several bands is returned for the first.
    """
    coordinates = BANDS * BAND_ROWS
    least = coordinates * similarity - 4.5 * (coordinates * similarity * (1 - similarity)) ** 0.5

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = []
            for column in (batch.column(0), batch.column(1)):
                ids, classes, masses, sketches = column.values.flatten()
                sketches = np.frombuffer(b"".join(sketches.to_pylist()), np.uint16).reshape(-1, coordinates)
                sides.append((column.offsets.to_numpy(), ids, classes.to_numpy(), masses.to_numpy(), sketches))
            (bounds, ids, classes, masses, sketches), (bounds_2, ids_2, classes_2, masses_2, sketches_2) = sides
            left, right, agreed = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for row, band in enumerate(batch.column(2).to_numpy()):
                a, b = slice(*bounds[row : row + 2]), slice(*bounds_2[row : row + 2])
                agree = sketches[a, None] == sketches_2[None, b]
                times = agree.sum(axis=2)
                bands = agree[:, :, : (band + 1) * BAND_ROWS].reshape(*times.shape, band + 1, BAND_ROWS).all(axis=3).sum(axis=2)
                light, heavy = np.minimum(masses[a, None], masses_2[None, b]), np.maximum(masses[a, None], masses_2[None, b])
                likely = (classes[a, None] != classes_2[None, b]) & (times >= least) & (bands == 1) & (light >= similarity * heavy)
                if closest:
                    best = np.where(likely, times, -1).argmax(axis=1)
                    x = np.flatnonzero(likely[np.arange(len(best)), best])
                    y = best[x]
                else:
                    x, y = np.nonzero(likely)
                left.append(x + a.start), right.append(y + b.start), agreed.append(times[x, y])
            left, right, agreed = map(np.concatenate, (left, right, agreed))
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(left)), ids_2.take(pa.array(right)), pa.array(agreed)], ["id", "partner", "times"])

    id_type = lists.schema["texts"].dataType.elementType["id"].dataType
    found = T.StructType([T.StructField("id", id_type), T.StructField("partner", id_type), T.StructField("times", T.LongType())])
    return lists.select("texts", "others", "band").mapInArrow(compare, found)


def _open_groups(groups: DataFrame) -> DataFrame:
    """Groups with texts of several classes: their largest class (``main``), the texts ``inside`` and ``outside`` it, and the ``work`` of comparing them."""
    classes = groups.groupBy("key", "class").agg(F.count("*").alias("n"))
    keys = classes.groupBy("key").agg(F.max(F.struct("n", "class")).alias("main"), F.sum("n").alias("n")).where("n > main.n")
    keys = keys.select("key", F.col("main.class").alias("main"), F.col("main.n").alias("inside"), (F.col("n") - F.col("main.n")).alias("outside"))
    return keep(groups.join(keys.withColumn("work", F.expr("double(outside) * (inside + outside)")), "key"))


def _split_groups(groups: DataFrame, texts: DataFrame, few: int, count_repeats: bool) -> DataFrame:
    """Open groups, those with more than ``few`` texts outside their largest class split where that saves work.

    Each split draws new bands, so none makes the next one miss more. Texts so
    alike that the parts of their group would take over half its work stay together.
    """
    groups = _open_groups(groups.withColumn("whole", F.lit(None).cast("long")))
    done, draw = groups.where(F.col("outside") <= few), 0
    large = groups.where(F.col("outside") > few)
    while not large.isEmpty():
        draw += 1
        fine = fine_bands(texts.join(large.select("id").distinct(), "id", "left_semi"), draw, count_repeats)
        parts = large.join(fine, "id").select("id", "class", "mass", "sketch", "band", F.col("key").alias("whole"), F.explode("more").alias("more"))
        parts = _open_groups(parts.withColumn("key", F.xxhash64("whole", "more")).drop("more"))
        needed = parts.groupBy("whole", "key").agg(F.first("work").alias("work")).groupBy("whole").agg(F.sum("work").alias("needed"))
        sizes = large.groupBy("key").agg(F.first("work").alias("work"))
        alike = keep(sizes.join(needed, F.col("key") == needed["whole"]).where("2 * needed > work").select("key"))
        parts = parts.join(alike.select(F.col("key").alias("whole")), "whole", "left_anti")
        done = done.unionByName(large.join(alike, "key", "left_semi")).unionByName(parts.where(F.col("outside") <= few))
        large = parts.where(F.col("outside") > few)
    return done


def _pairs_between_classes(groups: DataFrame, texts: DataFrame, few: int, similarity: float, count_repeats: bool, closest: bool) -> DataFrame:
    """Likely pairs of texts that share a ``key`` but not their ``class``.

    In a group, the texts outside its largest class are compared with all texts, a
    list with a list at a time. With ``closest``, each of these texts gets one
    partner, the likeliest in all its groups.
    """
    groups = _split_groups(groups, texts, few, count_repeats)
    is_main = F.col("class") == F.col("main")
    part = F.pmod(F.xxhash64("id"), F.ceil(F.when(is_main, F.col("inside")).otherwise(F.col("outside")) / LIST_TEXTS))
    text = F.struct("id", F.xxhash64("class").alias("class"), "mass", "sketch")
    listed = groups.groupBy("key", "band", is_main.alias("is_main"), part.alias("part")).agg(F.collect_list(text).alias("texts"))
    left = listed.where("not is_main").select("key", "band", "part", "texts")
    right = listed.select("key", "is_main", F.col("part").alias("other_part"), F.col("texts").alias("others"))
    lists = left.join(right, "key")
    if not closest:
        lists = lists.where("is_main or part <= other_part")
    found = _likely_pairs(lists, similarity, closest)
    if closest:
        found = found.groupBy("id").agg(F.max(F.struct("times", "partner"))["partner"].alias("partner"))
    return _pairs(found, "partner")


def near_duplicate_classes(
    docs: DataFrame, id_column: str = "doc_id", similarity: float = SIMILARITY, count_repeats: bool = False, few: int = 4096
) -> DataFrame:
    """Class of every text: texts are in one class if a chain of similar texts links them.

    Similarity is that of the sets of five-word runs (with ``count_repeats``, of
    the runs with their counts); a text under five words is one run. Texts with
    the same words are one text from the start, so any number of copies costs one
    comparison.

    Texts that share a band form a group. First, each text is compared with the
    likely original of its groups, the text that shares most bands in all; that
    makes most copies of one text one class. Then each text outside the largest
    class of a group is compared with its likeliest partner in another class.
    At last all likely pairs of texts still in different classes are compared. Pairs
    are likely if their signatures agree about as often as similar texts' do, which
    is found on lists of signatures without making the pairs. A group with more than
    ``few`` texts outside its largest class is first split by new bands, again and
    again, if that saves comparisons. Each split misses a pair of similarity 0.8
    about twice in 10,000.

    Returns the id and ``class_id``, the smallest id of the class. Texts without a
    word stand alone. Rows that share an id count as one text that has all their
    links. Null ids get a null class.
    """
    signed = keep(text_signatures(docs, id_column, count_repeats).withColumnRenamed(id_column, "id"))
    contents = keep(signed.where("one is not null and id is not null").groupBy("one", "two").agg(F.min(F.struct("id", "mass", "bands", "sketch")).alias("first")).select("one", "two", "first.*"))
    groups = contents.select("id", "mass", "sketch", F.posexplode("bands").alias("band", "key"))
    shared = groups.groupBy("key").agg(F.count("*").alias("texts")).where("texts > 1")
    groups = keep(groups.join(shared, "key"))
    fame = keep(groups.groupBy("id").agg(F.sum("texts").alias("fame")))
    texts = keep(docs.select(F.col(id_column).alias("id"), "text").join(lookup(fame).select("id"), "id"))

    originals = groups.join(fame, "id").groupBy("key").agg(F.max(F.struct("fame", "id"))["id"].alias("original"))
    links = keep(verified(_pairs(groups.join(originals, "key"), "original"), texts, similarity, count_repeats))
    for closest in (True, False):
        classes = components(links).select("id", F.col("label").alias("class"))
        classed = groups.drop("texts").join(classes, "id", "left").withColumn("class", F.coalesce("class", "id"))
        more = _pairs_between_classes(classed, texts, few, similarity, count_repeats, closest)
        links = links.unionByName(keep(verified(more, texts, similarity, count_repeats)))
    labels = components(links)

    first = contents.select("one", "two", F.col("id").alias("first_id"))
    classes = signed.select("id", "one", "two").join(first, ["one", "two"], "left")
    classes = classes.join(labels.select(F.col("id").alias("first_id"), "label"), "first_id", "left")
    return classes.select(F.col("id").alias(id_column), F.coalesce("label", "first_id", "id").alias("class_id"))


def document_classes(spark, source_dir: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, source_dir, "documents"))
