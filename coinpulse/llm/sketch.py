"""A count-min sketch of items found in whole texts, merged over all partitions and kept as one bit per counter."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinpulse.llm.tables import short_lived_shuffles
from coinpulse.llm.words import mix

#: Bits of a bitmap that one row of ``bitmap_construct_agg`` holds.
BUCKET = 1 << 15
#: Items a task gathers before it hands on their counts.
GATHERED = 1 << 22


class FrequentItems:
    """Which items may occur ``least`` times or more. It errs only towards yes."""

    def __init__(self, bits: np.ndarray, cells: int, rows: int):
        self.bits, self.cells, self.rows = bits, cells, rows

    def may_hold(self, items: np.ndarray) -> np.ndarray:
        found = np.ones(len(items), bool)
        for cells in _cells(items, self.cells, self.rows):
            found &= (self.bits[cells >> 3] >> (cells & 7).astype(np.uint8) & 1).astype(bool)
        return found


def _cells(items: np.ndarray, cells: int, rows: int) -> list[np.ndarray]:
    """The counter of each item in each row of the sketch; the rows stand one after the other."""
    return [(mix(items + np.uint64(row)) & np.uint64(cells - 1)).astype(np.int64) + row * cells for row in range(rows)]


def frequent_items(
    texts: DataFrame, items: Callable[[pa.RecordBatch], Iterator[np.ndarray]], least: int, rows: int = 2, most_cells: int = 1 << 29
) -> FrequentItems:
    """Sketch the 64-bit ``items`` of every batch of ``texts`` (its last column is the text) and keep which counters reach ``least``.

    Each task counts its own partition and Spark adds the partitions up. A row of
    the sketch has about as many counters as the texts have words, and at most
    ``most_cells``, so that the bits, which every task gets, stay below ``rows *
    most_cells / 8`` bytes. Larger inputs share counters more often: then more
    items pass that occur fewer than ``least`` times, but none is ever missed.
    """
    size = texts.agg(F.sum(F.octet_length(texts.columns[-1]))).first()[0] or 0
    cells = min(most_cells, max(BUCKET, 1 << int(size // 6).bit_length()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = [], 0
        for batch in batches:
            for found in items(batch):
                waiting.append(found)
                held += len(found)
                if held >= GATHERED:
                    yield counted(waiting)
                    waiting, held = [], 0
        if held:
            yield counted(waiting)

    def counted(waiting: list[np.ndarray]) -> pa.RecordBatch:
        parts = [np.unique(c, return_counts=True) for c in _cells(np.concatenate(waiting), cells, rows)]
        at, n = (np.concatenate(x) for x in zip(*parts))
        return pa.RecordBatch.from_arrays([pa.array((at // BUCKET).astype(np.int32)), pa.array((at % BUCKET).astype(np.int32)), pa.array(n)], ["bucket", "bit", "n"])

    counts = texts.mapInArrow(count, "bucket int, bit int, n long").repartition("bucket").groupBy("bucket", "bit").agg(F.sum("n").alias("n"))
    reached = counts.where(F.col("n") >= least).groupBy("bucket").agg(F.bitmap_construct_agg(F.col("bit").cast("long")).alias("bits"))
    bits = np.zeros(rows * cells // 8, np.uint8)
    with short_lived_shuffles(texts.sparkSession):
        found = reached.select("*").collect()
    for bucket, part in found:
        bits[bucket * BUCKET // 8 : (bucket + 1) * BUCKET // 8] = np.frombuffer(part, np.uint8)
    return FrequentItems(bits, cells, rows)
