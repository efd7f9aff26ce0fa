"""Rule statistics of whole texts, and an isolation forest that finds the texts that stand apart."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coinpulse.llm.tables import field_like, first_by_hash, keep, read_table
from coinpulse.llm.words import Block, blocks, mix

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Further counts that only the forest looks at.
SHAPES = ("n_chars", "n_upper", "n_punctuation")

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_UPPER = np.isin(np.arange(256), np.arange(ord("A"), ord("Z") + 1))
_PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?\"'()[]{}-_/\\=+~^@"))
_CHARACTER = (np.arange(256) & 0xC0) != 0x80  # bytes that begin a code point


def _per_text(block: Block, mask: np.ndarray) -> np.ndarray:
    """Marked bytes of each text."""
    upto = np.zeros(len(mask) + 1, np.int64)
    np.cumsum(mask, out=upto[1:])
    return upto[block.offsets[1:]] - upto[block.offsets[:-1]]


def _first_seen(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """True where a hash occurs for the first time in its row; items must stand in text order."""
    keys = mix(hashes ^ mix(rows.astype(np.uint64) + np.uint64(1)))
    seen = np.zeros(len(keys), bool)
    seen[np.unique(keys, return_index=True)[1]] = True
    return seen


def _repeat_words(block: Block, window: int) -> np.ndarray:
    """Words that lie in a run of ``window`` words that the text holds at least twice."""
    n = len(block.starts)
    whole = np.flatnonzero(block.rows[: max(0, n - window + 1)] == block.rows[window - 1 :][: max(0, n - window + 1)])
    rows, hashes = block.shingles(window)
    rows, hashes = rows[: len(whole)], hashes[: len(whole)]  # without texts shorter than a window
    keys = mix(hashes ^ mix(rows.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    repeated = np.zeros(len(keys), bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    at = whole[repeated]
    edges = np.bincount(at, minlength=n + window) - np.bincount(at + window, minlength=n + window)
    covered = np.cumsum(edges)[:n] > 0
    return np.bincount(block.rows[covered], minlength=block.size)


def _duplicate_lines(block: Block) -> np.ndarray:
    """Lines with a word that equal an earlier line, per text."""
    breaks = np.flatnonzero(block.data == 0x0A)
    starts = np.unique(np.concatenate([block.offsets[:-1], breaks + 1]))
    starts = starts[starts < len(block.data)]
    ends = np.searchsorted(breaks, starts)
    rows = np.searchsorted(block.offsets, starts, side="right") - 1
    ends = np.minimum(np.append(breaks, len(block.data))[ends], block.offsets[rows + 1])
    held = np.searchsorted(block.starts, ends) > np.searchsorted(block.starts, starts)
    starts, ends, rows = starts[held], ends[held], rows[held]
    again = ~_first_seen(rows, block.hashes(starts, ends))
    return np.bincount(rows[again], minlength=block.size)


def block_statistics(block: Block, window: int = 5) -> np.ndarray:
    """One row per text with ``COUNTS`` and ``SHAPES``."""
    characters = _CHARACTER[block.data]
    upto = np.zeros(len(characters) + 1, np.int64)
    np.cumsum(characters, out=upto[1:])
    word_chars = np.bincount(block.rows, weights=upto[block.ends] - upto[block.starts], minlength=block.size)
    marks = [_per_text(block, mask[block.data]) for mask in (_SYMBOLS, _CHARACTER, _UPPER, _PUNCTUATION)]
    columns = [block.word_counts, word_chars, marks[0], _duplicate_lines(block), _repeat_words(block, window), *marks[1:]]
    return np.stack(columns, axis=1).astype(np.int64)


def rule_statistics(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Count words, symbols, duplicate lines and repeated five-word runs of every whole text.

    A null or empty text counts 0 throughout. Repeated rows give repeated rows.
    """
    names = [*COUNTS, *SHAPES]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = np.concatenate([block_statistics(b) for b in blocks(batch.column(1))] or [np.zeros((0, len(names)), np.int64)])
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, table.T.copy())], [id_column, *names])

    schema = T.StructType([field_like(docs, id_column), *(T.StructField(n, T.LongType()) for n in names)])
    return docs.select(id_column, "text").mapInArrow(count, schema)


def features(counts: np.ndarray, prior: float = 20.0) -> np.ndarray:
    """Shares of the counted rows (columns as in ``COUNTS`` and ``SHAPES``), which don't grow with the length.

    ``prior`` ordinary words are added to each text, so that one odd word doesn't
    make a short text odd. Repetition isn't among them: the fixed rules judge it,
    and most texts have none, so that a single repeated line would stand out.
    """
    words = counts[:, 0] + prior
    chars = counts[:, 5] + 6 * prior
    return np.stack(
        [
            (counts[:, 1] + 5 * prior) / words,  # mean word length
            counts[:, 2] / words,  # symbols
            counts[:, 6] / chars,  # upper case
            counts[:, 7] / words,  # punctuation
        ],
        axis=1,
    )


class IsolationForest:
    """Random axis-parallel splits; rows that few splits set apart are anomalies.

    Trees are complete binary arrays: node i has the children 2i+1 and 2i+2, and
    a node without a split carries the path length of whoever ends there.
    """

    def __init__(self, sample: np.ndarray, trees: int = 200, rows: int = 256, seed: int = 5):
        random = np.random.default_rng(seed)
        rows = min(rows, len(sample))
        self.depth = max(1, int(np.ceil(np.log2(max(rows, 2)))))
        nodes = 2 ** (self.depth + 1) - 1
        self.column = np.zeros((trees, nodes), np.int64)
        self.split = np.full((trees, nodes), np.inf)
        self.length = np.zeros((trees, nodes))
        self.normal = self._rest(rows) or 1.0
        for tree in range(trees):
            self._grow(tree, 0, 0, sample[random.choice(len(sample), rows, replace=False)] if rows else sample, random)

    @staticmethod
    def _rest(rows: int) -> float:
        """Mean depth of a random search tree over that many rows."""
        return 0.0 if rows < 2 else 2 * (np.log(rows - 1) + np.euler_gamma) - 2 * (rows - 1) / rows

    def _grow(self, tree: int, node: int, depth: int, rows: np.ndarray, random: np.random.Generator) -> None:
        wide = np.flatnonzero(np.ptp(rows, axis=0) > 0) if len(rows) > 1 else []
        if depth == self.depth or not len(wide):
            length = depth + self._rest(len(rows))
            while node < self.length.shape[1]:  # without a split, a walk goes on to the left
                self.length[tree, node] = length
                node = 2 * node + 1
            return
        column = random.choice(wide)
        split = random.uniform(rows[:, column].min(), rows[:, column].max())
        self.column[tree, node], self.split[tree, node] = column, split
        self._grow(tree, 2 * node + 1, depth + 1, rows[rows[:, column] <= split], random)
        self._grow(tree, 2 * node + 2, depth + 1, rows[rows[:, column] > split], random)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly score between 0 and 1; about 0.5 and below is ordinary."""
        total, index = np.zeros(len(rows)), np.arange(len(rows))
        for column, split, length in zip(self.column, self.split, self.length):
            node = np.zeros(len(rows), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (rows[index, column[node]] > split[node])
            total += length[node]
        return 2.0 ** (-total / len(self.column) / self.normal)


def _calibrated(scored: DataFrame, labels: DataFrame, id_column: str, good_loss: float) -> float:
    """The score that splits labelled bad from good rows best while losing at most ``good_loss`` of the good.

    Scores are counted per thousandth, so the driver gets a thousand rows at most per label.
    """
    cells = scored.join(labels.select(id_column, "quality").where("quality is not null"), id_column)
    cells = cells.groupBy("quality", F.floor(F.col("anomaly") * 1000).alias("cell")).count().toPandas()
    good, bad = np.zeros(1002), np.zeros(1002)
    for quality, cell, rows in cells.itertuples(index=False):
        (good if quality == 1 else bad)[int(cell)] += rows
    lost, caught = np.cumsum(good[::-1])[::-1], np.cumsum(bad[::-1])[::-1]
    if not lost[0] or not caught[0]:
        return 1.0
    gain = np.where(lost <= good_loss * lost[0], caught / caught[0] - lost / lost[0], -1.0)
    return int(gain.argmax()) / 1000


def judge_quality(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", sample_rows: int = 20_000, good_loss: float = 0.005
) -> DataFrame:
    """Rule counts of every text with the verdict of fixed rules and of an isolation forest.

    ``base_failed``: under ten words, or more than a fifth of the words in
    repeated five-word runs. The other texts are kept unless their anomaly score
    reaches a threshold that the labelled rows set (``quality`` 1 good, 0 bad);
    without labels of both kinds nothing more is dropped. The forest is fitted on
    up to ``sample_rows`` texts drawn by hash; every text is scored.
    """
    counts = keep(rule_statistics(docs, id_column))
    names = [*COUNTS, *SHAPES]
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    sample = first_by_hash(counts.where("n_words >= 10"), F.xxhash64(F.lit(3), F.col(id_column)), sample_rows).select(*names).toPandas()
    forest = IsolationForest(features(sample.to_numpy().reshape(-1, len(names))))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = np.stack([c.to_numpy() for c in batch.columns[1:]], axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(forest.score(features(table)))], [*batch.schema.names, "anomaly"])

    schema = T.StructType([*counts.schema.fields, T.StructField("anomaly", T.DoubleType())])
    scored = keep(counts.mapInArrow(score, schema))
    limit = _calibrated(scored.where(~failed), labels, id_column, good_loss)
    return scored.select(id_column, *COUNTS, failed.alias("base_failed"), (~failed & (F.col("anomaly") < limit)).alias("kept"), "anomaly")


def quality_verdicts(spark, source_dir: str) -> DataFrame:
    """Rule counts and verdict of every document, with thresholds from the labelled ones."""
    return judge_quality(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels"))
