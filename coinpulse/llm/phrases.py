"""Collocations: phrases of two and three words that stand together far more often than their words would by chance.

Texts form a weighted de Bruijn graph. Its nodes are word pairs and its edges are
three-word runs, each leading from its first pair to its last. Only edges are
counted. A pair occurs as often as edges leave it, with an edge into nowhere where
a piece of text ends, and a word as often as edges begin with it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinpulse.llm.sketch import FrequentItems, frequent_items
from coinpulse.llm.tables import keep, keep_packed, read_table
from coinpulse.llm.words import Block, blocks, mix, paired, strings

_CLEAN = np.arange(256, dtype=np.uint8)
_CLEAN[ord("A") : ord("Z") + 1] += 32
_CLEAN[list(b".,;:!?\x0b\x0c\r")] = 0x0A


class Pieces:
    """The words of a block of texts in lower case, and which of them are followed by one or two more in their piece.

    ``data`` holds them with one space between them, from ``starts`` to ``ends``.
    """

    def __init__(self, languages: np.ndarray, block: Block):
        clean = Block(block.first, _CLEAN[block.data], block.offsets)
        breaks = np.zeros(len(clean.data) + 1, np.int64)
        np.cumsum(clean.data == 0x0A, out=breaks[1:])
        n = len(clean.rows)
        self.rows = clean.rows + block.first
        self.ends = np.cumsum(clean.ends - clean.starts + 1) - 1
        self.starts = self.ends - (clean.ends - clean.starts)
        places = np.arange(n and self.ends[-1] + 1) + np.repeat(clean.starts - self.starts, clean.ends - clean.starts + 1)
        self.data = clean.data[np.minimum(places, len(clean.data) - 1)]
        self.data[self.ends] = 0x20
        # Not symmetric: the word "de" in a text in "en" is another one than "en" in "de", and than "en" in "en".
        self.words = paired(languages[self.rows], clean.word_hashes)
        self.followed = np.zeros(n + 1, bool)
        self.followed[: max(0, n - 1)] = (clean.rows[1:] == clean.rows[:-1]) & (breaks[clean.ends[:-1]] == breaks[clean.starts[1:]])
        self.followed_twice = self.followed[:-1] & self.followed[1:]
        self.followed = self.followed[:-1]

    def pairs(self) -> np.ndarray:
        """A hash of each word and the next; only that of followed words means a pair."""
        return mix(self.words + np.uint64(0x9E3779B97F4A7C15) * np.roll(self.words, -1))


def _pieces(batch: pa.RecordBatch) -> Iterator[Pieces]:
    languages = batch.column(0).dictionary_encode()
    values = pa.array([hash_text(value) for value in languages.dictionary.to_pylist()], pa.uint64())
    codes = values.take(languages.indices).to_numpy()
    for block in blocks(batch.column(1)):
        yield Pieces(codes, block)


def hash_text(text: str) -> int:
    data = np.frombuffer(text.encode() or b"\0", np.uint8)
    return int(Block(0, data, np.array([0, len(data)])).hashes(np.array([0]), np.array([len(data)]))[0])


def phrase_edges(docs: DataFrame, least: int) -> DataFrame:
    """How often (``n``) each ``run`` of three words leads on from its first two, in each ``lang``.

    A run of one or two words is an edge into nowhere: the piece ends there, or the next
    pair is rarer than ``least`` by a sketch of all pairs, so that no phrase leads
    through it. So every word occurrence begins one run, and a frequent pair as many
    as it occurs.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")

    def pairs(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for pieces in _pieces(batch):
            yield pieces.pairs()[pieces.followed]

    sketch = docs.sparkSession.sparkContext.broadcast(frequent_items(texts, pairs, least, rows=1))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pieces in _pieces(batch):
                yield counted(batch.column(0), pieces, sketch.value)

    def counted(languages: pa.Array, pieces: Pieces, frequent: FrequentItems) -> pa.RecordBatch:
        pairs = pieces.pairs()
        second = pieces.followed & frequent.may_hold(pairs)
        third = second & pieces.followed_twice & np.roll(second, -1)
        edges = mix(pieces.words + second) ^ np.where(second, pairs, 0) ^ np.where(third, mix(np.roll(pairs, -1) + np.uint64(3)), 0)
        _, at, n = np.unique(edges, return_index=True, return_counts=True)
        runs = strings(pieces.data, pieces.starts[at], pieces.ends[at + second[at] + third[at]])
        return pa.RecordBatch.from_arrays([languages.take(pa.array(pieces.rows[at])), runs, pa.array(n)], ["lang", "run", "n"])

    return texts.mapInArrow(count, "lang string, run string, n long").groupBy("lang", "run").agg(F.sum("n").alias("n"))


def _score(together: Column, left: Column, right: Column) -> Column:
    """A million times ``together`` squared by ``left`` times ``right``, rounded down, in whole numbers of up to 38 digits."""
    squared = together.cast("decimal(16,0)") * together.cast("decimal(16,0)")
    above = (F.lit(1_000_000).cast("decimal(7,0)") * squared).cast("decimal(38,0)")
    below = (left.cast("decimal(19,0)") * right.cast("decimal(19,0)")).cast("decimal(38,0)")
    return F.call_function("div", above, below)


def phrases(docs: DataFrame, least: int = 10, most: int = 2000, absorbed: int = 50) -> DataFrame:
    """The ``most`` best phrases of each language (``rank`` from 1) with their counts.

    ``a`` is how often the ``phrase`` occurs, at least ``least`` times. Cut in two, its parts
    occur ``l`` and ``r`` times; of the two ways to cut three words, the one with the
    lower ``score`` counts, or the first. ``n`` is the number of words of the
    language. Where a pair passes at least ``absorbed`` percent of its occurrences on
    to or from one edge, the path through it is compacted: the pair is only part of that longer phrase.

    Text is cut into pieces at punctuation and line breaks; phrases don't cross
    them, and capitals A to Z don't count. Null texts are empty, a null language is
    ``und``, repeated rows count each time, and an empty table has no phrases. Equal scores
    go by ``a``, then by the bytes of the phrase.
    """
    edges = keep_packed(phrase_edges(docs, least))
    length = F.regexp_count("run", F.lit(" ")) + 1
    words, pairs = (
        keep(edges.where(length >= k).groupBy("lang", F.substring_index("run", " ", k).alias("part")).agg(F.sum("n").alias("f")).where(F.col("f") >= least))
        for k in (1, 2)
    )
    triples = edges.where((F.col("n") >= least) & (length == 3))
    first, last = (lambda k, column="phrase": F.substring_index(column, " ", k)), (lambda k, column="phrase": F.substring_index(column, " ", -k))
    passed_on = triples.select("lang", F.explode(F.array(first(2, "run"), last(2, "run"))).alias("part"), "n")
    paths = passed_on.groupBy("lang", "part").agg(F.max("n").alias("through"))
    two = pairs.join(paths, ["lang", "part"], "left").where(F.coalesce(100 * F.col("through") < absorbed * F.col("f"), F.lit(True)))
    two = two.select("lang", F.col("part").alias("phrase"), F.col("f").alias("a"))
    three = triples.select("lang", F.col("run").alias("phrase"), F.col("n").alias("a"))

    def with_counts(table: DataFrame, parts: DataFrame, part: Column, name: str) -> DataFrame:
        return table.withColumn("part", part).join(parts.withColumnRenamed("f", name), ["lang", "part"]).drop("part")

    two = with_counts(with_counts(two, words, first(1), "l"), words, last(1), "r").withColumn("score", _score(F.col("a"), F.col("l"), F.col("r")))
    three = with_counts(with_counts(three, words, first(1), "l1"), pairs, last(2), "r1")
    three = with_counts(with_counts(three, pairs, first(2), "l2"), words, last(1), "r2")
    cuts = [F.struct(_score(F.col("a"), F.col(f"l{k}"), F.col(f"r{k}")).alias("score"), F.lit(k), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r")) for k in (1, 2)]
    three = three.withColumn("cut", F.least(*cuts)).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    scored = two.unionByName(three)
    totals = edges.groupBy("lang").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = scored.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= most)
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark, source_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language in the documents."""
    return phrases(read_table(spark, source_dir, "documents"))
