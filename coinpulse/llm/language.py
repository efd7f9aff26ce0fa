"""Language identification with a small convolutional network over the bytes of a text."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coinpulse.llm.tables import field_like, keep, lookup, read_table
from coinpulse.llm.words import blocks

#: The answer for texts without a letter.
UNDETERMINED = "und"

_ASCII_LETTERS = np.isin(np.arange(256) | 32, np.arange(ord("a"), ord("z") + 1)) & (np.arange(256) < 128)


class ByteNetwork:
    """Byte embeddings, filters of several widths, the greatest response of each, and a softmax.

    A text is read in windows of ``window`` bytes that overlap by one byte less
    than the widest filter, so no run of bytes is missed.
    """

    def __init__(self, languages: Sequence[str], widths: Sequence[int] = (2, 3, 4), filters: int = 12, embedding: int = 8, window: int = 256, seed: int = 1):
        random = np.random.default_rng(seed)
        self.languages, self.widths, self.window = list(languages), list(widths), window
        self.widest, self.filters = max(widths), filters * len(widths)
        self.embed = random.normal(0, 0.5, (256, embedding)).astype(np.float32)
        self.kernel = random.normal(0, 0.3, (self.widest, embedding, self.filters)).astype(np.float32)
        self.reach = np.zeros((self.widest, 1, self.filters), np.float32)  # 1 where a filter of that width looks
        for i, width in enumerate(self.widths):
            self.reach[:width, :, i * filters : (i + 1) * filters] = 1
        self.kernel *= self.reach
        self.bias = np.zeros(self.filters, np.float32)
        self.weights = random.normal(0, 0.1, (self.filters, len(self.languages))).astype(np.float32)
        self.offset = np.zeros(len(self.languages), np.float32)

    def cut(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Windows of the byte ranges, padded with zero bytes, and the range each comes from."""
        step = self.window - self.widest + 1
        pieces = np.maximum(1, -(-(ends - starts - self.widest + 1) // step))
        of = np.repeat(np.arange(len(starts)), pieces)
        nth = np.arange(len(of)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        at = (starts[of] + nth * step)[:, None] + np.arange(self.window)
        padded = np.append(data, np.uint8(0))
        return padded[np.where(at < ends[of][:, None], at, len(data))], of

    def fit(self, windows: np.ndarray, targets: np.ndarray, epochs: int = 12, batch: int = 64, rate: float = 0.01, seed: int = 2) -> None:
        """Adam on the cross-entropy of single windows."""
        random = np.random.default_rng(seed)
        names = ("embed", "kernel", "bias", "weights", "offset")
        moments = {n: (np.zeros_like(getattr(self, n)), np.zeros_like(getattr(self, n))) for n in names}
        step, spots = 0, self.window - self.widest + 1
        for _ in range(epochs):
            order = random.permutation(len(windows))
            for first in range(0, len(order), batch):
                rows = order[first : first + batch]
                x, y = windows[rows], targets[rows]
                e = self.embed[x]
                wide = np.concatenate([e[:, k : k + spots] for k in range(self.widest)], axis=2)
                flat = self.kernel.reshape(-1, self.filters)
                found = wide @ flat
                peak = found.argmax(axis=1)
                top = np.take_along_axis(found, peak[:, None], 1)[:, 0] + self.bias
                hidden = np.maximum(top, 0)
                p = self._softmax(hidden @ self.weights + self.offset)
                p[np.arange(len(y)), y] -= 1
                p /= len(y)
                back = (p @ self.weights.T) * (top > 0)
                at = np.take_along_axis(wide[:, :, :, None].reshape(len(y), spots, -1), peak[:, :, None], 1)
                slopes = {"weights": hidden.T @ p, "offset": p.sum(0), "bias": back.sum(0)}
                slopes["kernel"] = np.einsum("bfe,bf->ef", at, back).reshape(self.kernel.shape) * self.reach
                pull = np.einsum("bf,ef->bfe", back, flat).reshape(len(y), self.filters, self.widest, -1)
                slopes["embed"] = np.zeros_like(self.embed)
                for k in range(self.widest):
                    np.add.at(slopes["embed"], np.take_along_axis(x, peak + k, 1), pull[:, :, k])
                step += 1
                for n in names:
                    m, v = moments[n]
                    m += 0.1 * (slopes[n] - m)
                    v += 0.001 * (slopes[n] ** 2 - v)
                    getattr(self, n)[...] -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)

    @staticmethod
    def _softmax(x: np.ndarray) -> np.ndarray:
        x = np.exp(x - x.max(axis=1, keepdims=True))
        return x / x.sum(axis=1, keepdims=True)

    def compile(self) -> None:
        """Add the filters' responses to each pair of bytes up in advance; prediction then only looks them up."""
        single = np.einsum("be,kef->kbf", self.embed, self.kernel)
        single = np.concatenate([single, np.zeros((self.widest % 2, 256, self.filters), np.float32)])
        self.pairs = [(single[k][None, :, :] + single[k + 1][:, None, :]).reshape(65536, -1) for k in range(0, len(single), 2)]

    def predict(self, windows: np.ndarray, batch: int = 128) -> np.ndarray:
        """Probability of each language for each window."""
        out, spots = [np.zeros((0, len(self.languages)), np.float32)], self.window - self.widest + 1
        for first in range(0, len(windows), batch):
            x = windows[first : first + batch].astype(np.int64)
            codes = x[:, :-1] | x[:, 1:] << 8  # a pair's second byte is the high one
            found = self.pairs[0].take(codes[:, :spots], axis=0)
            for k, table in enumerate(self.pairs[1:], 1):
                found += table.take(codes[:, 2 * k : 2 * k + spots], axis=0)
            out.append(self._softmax(np.maximum(found.max(axis=1) + self.bias, 0) @ self.weights + self.offset))
        return np.concatenate(out)


def train_network(labelled: DataFrame, texts_per_language: int = 400, windows_per_text: int = 6, seed: int = 3) -> ByteNetwork:
    """Fit the network on up to ``texts_per_language`` texts of each ``lang``, chosen by a hash of the text.

    Rows with a null language or text are passed over. Windows come from all
    parts of a text.
    """
    order = F.xxhash64(F.lit(seed), F.col("text"))
    pick = Window.partitionBy("lang").orderBy("_order", "text")
    usable = labelled.where("lang is not null and text is not null").select("lang", "text", order.alias("_order"))
    # Texts that can hardly be chosen go first, so that no task gets more of a language as the input grows.
    sizes = keep(usable.groupBy(F.col("lang").alias("of_lang")).agg(F.count("*").alias("_texts")))
    usable = usable.join(lookup(sizes), F.col("lang") == F.col("of_lang")).where(
        F.col("_order") / 2.0**64 + 0.5 <= 4.0 * texts_per_language / F.col("_texts")
    )
    sample = usable.withColumn("_nth", F.row_number().over(pick)).where(F.col("_nth") <= texts_per_language).select("lang", "text").toPandas()
    sample = sample.sort_values(["lang", "text"], ignore_index=True)
    languages = sorted(sample["lang"].unique())
    network, random = ByteNetwork(languages or [UNDETERMINED]), np.random.default_rng(seed)
    windows, targets = [], []
    for lang, text in sample.itertuples(index=False):
        data = np.frombuffer(text.encode(), np.uint8)
        cut, _ = network.cut(data, np.array([0]), np.array([len(data)]))
        cut = cut[random.permutation(len(cut))[:windows_per_text]]
        short = cut[: len(cut) // 3].copy()
        for row in short:  # short texts must be told apart as well
            row[random.integers(12, 100) :] = 0
        windows += [cut, short]
        targets += [languages.index(lang)] * (len(cut) + len(short))
    if len(languages) > 1:
        network.fit(np.concatenate(windows), np.array(targets))
    return network


def identify_language(docs: DataFrame, network: ByteNetwork, id_column: str = "doc_id", extra: Sequence[str] = ()) -> DataFrame:
    """Language and score of every whole text.

    The score is the mean probability over all windows of the text. Texts that are
    null or hold no letter get ``und`` with score 0; if no language was learned,
    so does every text. ``extra`` names columns of ``docs`` to carry along.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)
    columns = [*dict.fromkeys([id_column, *extra])]
    text_at = columns.index("text") if "text" in columns else len(columns)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = shared.value
        net.compile()
        names = np.array([*net.languages, UNDETERMINED], object)
        for batch in batches:
            picks, scores = [], []
            for block in blocks(batch.column(text_at)):
                letters = np.append(0, np.cumsum(_ASCII_LETTERS[block.data]))[block.offsets]
                letters = np.diff(letters) > 0
                for row in np.flatnonzero(~letters & (np.diff(block.offsets) > 0)):
                    letters[row] = any(map(str.isalpha, bytes(block.data[block.offsets[row] : block.offsets[row + 1]]).decode()))
                windows, of = net.cut(block.data, block.offsets[:-1], block.offsets[1:])
                found = net.predict(windows)
                sums = np.stack([np.bincount(of, column, block.size) for column in found.T], axis=1)
                mean = sums / np.bincount(of, minlength=block.size)[:, None]
                best = mean.argmax(axis=1)
                picks.append(np.where(letters, best, len(names) - 1))
                scores.append(np.where(letters & (names[best] != UNDETERMINED), np.clip(mean.max(axis=1), 0, 1), 0.0))
            picks, scores = np.concatenate(picks or [np.zeros(0, int)]), np.concatenate(scores or [np.zeros(0)])
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(columns)], pa.array(names[picks], pa.string()), pa.array(scores)], [*columns, "lang_pred", "score"])

    schema = T.StructType([*(field_like(docs, c) for c in columns), T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return docs.select(*columns, *([] if "text" in columns else ["text"])).mapInArrow(identify, schema)


def held_out(id_column: Column) -> Column:
    """A quarter of the ids, never learned from."""
    return F.crc32(id_column.cast("string").cast("binary")) % 4 == 2


def language_predictions(spark, source_dir: str) -> DataFrame:
    """Predicted language of every document by a network that learned from three quarters of the labelled ones."""
    docs = read_table(spark, source_dir, "documents")
    network = train_network(docs.where(~held_out(F.col("doc_id"))))
    found = identify_language(docs, network)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
