"""Removal of word passages that also stand elsewhere, found with a sketch before anything is grouped."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coinpulse.llm.sketch import frequent_items
from coinpulse.llm.tables import field_like, read_table
from coinpulse.llm.words import Block, blocks, joined_words, run_hashes

#: Words of the short run that stands for a window in the sketch.
MARK = 8


def window_marks(block: Block, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The windows of a block by their first words, the place of each one's mark, and the hashes of all places.

    The mark is the run of ``MARK`` words with the least hash in the window, so
    equal windows have equal marks at the same place, and neighbouring windows
    mostly share theirs: there are far fewer marks than windows.
    """
    n = len(block.rows) - window + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    hashes = run_hashes(block.word_hashes, min(MARK, window))
    least = hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(len(hashes), dtype=np.uint64)
    span, reach = window - min(MARK, window) + 1, 1
    while 2 * reach <= span:
        least, reach = np.minimum(least[:-reach], least[reach:]), 2 * reach
    least = np.minimum(least[:n], least[span - reach :][:n])
    starts = np.flatnonzero(block.rows[:n] == block.rows[window - 1 :])
    return starts, (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64), hashes


def drop_repeated_passages(docs: DataFrame, id_column: str = "doc_id", window: int = 35) -> DataFrame:
    """Every whole text without the words of ``window``-word passages that start anywhere else too.

    Both places count, in other texts as in the same one, and what is removed
    doesn't depend on what else is. ``kept`` joins the other words by one space;
    ``n_words`` and ``n_removed`` count words.

    First the partitions' sketches of window marks are merged, which estimate how
    often a window occurs and never too low. Only windows that may be repeated are
    grouped, by a 64-bit hash of their words. Those that turn out to be single
    are few. They go back to their texts, which drop every other window found by the sketch.

    One row per row of ``docs``; a repeated row has its passages elsewhere. A null
    or empty text has no words, an empty table gives an empty result, and other
    columns are left out. Texts of fewer than ``window`` words keep all of them.
    """

    def marks(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for block in blocks(batch.column(batch.num_columns - 1)):
            _, places, hashes = window_marks(block, window)
            yield hashes[np.unique(places)]

    sketch = docs.sparkSession.sparkContext.broadcast(frequent_items(docs.select("text"), marks, least=2))

    def suspects(block: Block) -> tuple[np.ndarray, np.ndarray]:
        """First words and hashes of the windows that may be repeated."""
        starts, places, hashes = window_marks(block, window)
        starts = starts[sketch.value.may_hold(hashes[places])]
        return starts, run_hashes(block.word_hashes, window)[starts].view(np.int64)

    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for block in blocks(batch.column(1)):
                starts, hashes = suspects(block)
                yield pa.RecordBatch.from_arrays([pa.array(hashes), pa.array(keys[block.first + block.rows[starts]])], ["passage", "text_key"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            singles = batch.column(2)
            bounds, values = singles.offsets.to_numpy(), singles.values.to_numpy()
            parts = []
            for block in blocks(batch.column(1)):
                starts, hashes = suspects(block)
                again = np.ones(len(starts), bool)
                for row in np.unique(block.rows[starts]):
                    own = values[bounds[block.first + row] : bounds[block.first + row + 1]]
                    if len(own):
                        here = slice(*np.searchsorted(block.rows[starts], [row, row + 1]))
                        again[here] = ~np.isin(hashes[here], own)
                starts, n = starts[again], len(block.rows)
                cover = np.bincount(starts, minlength=n + 1) - np.bincount(starts + window, minlength=n + 1)
                removed = np.cumsum(cover)[:n] > 0
                counts = np.bincount(block.rows[removed], minlength=block.size)
                parts.append((block.word_counts, counts, joined_words(block, ~removed)))
            if parts:
                n_words, n_removed, kept = zip(*parts)
                columns = [batch.column(0), pa.array(np.concatenate(n_words)), pa.array(np.concatenate(n_removed)), pa.concat_arrays(kept)]
                yield pa.RecordBatch.from_arrays(columns, [id_column, "n_words", "n_removed", "kept"])

    key = F.xxhash64(id_column, "text").alias("text_key")
    found = docs.select(key, "text").where("text is not null").mapInArrow(group, "passage long, text_key long")
    single = found.groupBy("passage").agg(F.count("*").alias("n"), F.min("text_key").alias("text_key")).where("n = 1")
    singles = single.groupBy("text_key").agg(F.collect_list("passage").alias("singles"))
    texts = docs.select(F.col(id_column), "text", key).join(singles, "text_key", "left")
    texts = texts.select(id_column, "text", F.coalesce("singles", F.array().cast("array<long>")).alias("singles"))
    counts = [T.StructField(name, T.LongType()) for name in ("n_words", "n_removed")]
    return texts.mapInArrow(cut, T.StructType([field_like(docs, id_column), *counts, T.StructField("kept", T.StringType())]))


def passage_removals(spark, source_dir: str) -> DataFrame:
    """How many words of each document stand in passages repeated elsewhere, and a digest of the rest."""
    found = drop_repeated_passages(read_table(spark, source_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
