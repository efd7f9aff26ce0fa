"""Runs of words that repeat with a period inside one text, found by seeds on diagonals."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coinpulse.llm.tables import field_like
from coinpulse.llm.words import blocks, joined_words, mix, paired, run_hashes

RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])


def guaranteed_overlap(shortest: int) -> int:
    """Words that any run, moved on by its period, surely shares with itself: the least over all periods."""
    return min(max(shortest - period, 2 * period) for period in range(1, shortest + 1))


def find_runs(words: np.ndarray, shortest: int = 24) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, lengths and periods of all maximal runs of at least ``shortest`` words and three periods, by start, then period.

    Two places with the same k words are a seed on the diagonal of their
    distance, the lag. k is an overlap that a run with this lag surely has, so
    that each run holds a seed: ``guaranteed_overlap`` for lags up to it, then
    twice as many words for lags up to twice as long, and so on. As k is no less
    than the lag, the next place with the same k words is one period on, and
    places further on add nothing. A seed right after another of its lag lies in
    what that one already covers, so each run is extended once.
    """
    k = guaranteed_overlap(shortest)
    least_lag, grams = 1, run_hashes(words, k)
    places = np.arange(len(grams))
    found = [np.zeros((3, 0), np.int64)]
    while len(places):
        order = places[np.argsort(grams[places], kind="stable")]
        same = grams[order[1:]] == grams[order[:-1]]
        seeds, lags = order[:-1][same], np.diff(order)[same]
        near = (lags >= least_lag) & (lags <= k)
        seeds, lags = seeds[near], lags[near]
        diagonal = np.lexsort((seeds, lags))
        seeds, lags = seeds[diagonal], lags[diagonal]
        covered = np.zeros(len(seeds), bool)
        covered[1:] = (lags[1:] == lags[:-1]) & (seeds[1:] == seeds[:-1] + 1)
        first = np.flatnonzero(~covered)
        last = np.append(first[1:], len(seeds))[: len(first)] - 1
        found.append(np.stack([seeds[first], seeds[last] - seeds[first] + lags[first] + k, lags[first]]))
        repeated = np.zeros(len(grams), bool)
        repeated[order[:-1][same]] = repeated[order[1:][same]] = True
        places = np.flatnonzero(repeated[:-k] & repeated[k:])
        grams = paired(grams[:-k], grams[k:])
        least_lag, k = k + 1, 2 * k
    starts, lengths, periods = np.concatenate(found, axis=1)
    whole = lengths >= np.maximum(shortest, 3 * periods)
    order = np.lexsort((periods[whole], starts[whole]))
    return starts[whole][order], lengths[whole][order], periods[whole][order]


def periodic_runs(docs: DataFrame, id_column: str = "doc_id", shortest: int = 24) -> DataFrame:
    """The periodic runs of every whole text, and the text without their repetitions.

    A run is a stretch of words in which words a ``period`` apart are the same,
    at least ``shortest`` words and three periods long, that can't be extended.
    ``runs`` lists them by start, then period, with starts counted in words of the
    text. ``collapsed`` joins the words that are left by one space, once only the
    first period of each run is kept. Runs of different periods can overlap: a
    word goes if any run repeats it.

    One row per row of ``docs``, repeated rows and null ids included. A null
    or empty text has no run and an empty ``collapsed``; an empty table gives an
    empty result; other columns are left out. A text of any length is
    handled whole, in time near proportional to its words.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists, texts = [], []
            for block in blocks(batch.column(1)):
                own = block.word_hashes ^ mix(block.rows.astype(np.uint64) + np.uint64(1))  # no run crosses texts
                starts, lengths, periods = find_runs(own, shortest)
                again = np.bincount(starts + periods, minlength=len(own) + 1) - np.bincount(starts + lengths, minlength=len(own) + 1)
                texts.append(joined_words(block, np.cumsum(again)[: len(own)] == 0))
                rows = block.rows[starts]
                heads = np.searchsorted(block.rows, np.arange(block.size))
                items = pa.StructArray.from_arrays([pa.array(starts - heads[rows]), pa.array(lengths), pa.array(periods)], ["start", "length", "period"])
                bounds = np.searchsorted(rows, np.arange(block.size + 1)).astype(np.int32)
                lists.append(pa.ListArray.from_arrays(pa.array(bounds), items))
            if lists:
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.concat_arrays(lists), pa.concat_arrays(texts)], [id_column, "runs", "collapsed"])

    schema = T.StructType([field_like(docs, id_column), T.StructField("runs", T.ArrayType(RUN)), T.StructField("collapsed", T.StringType())])
    return docs.select(id_column, "text").mapInArrow(find, schema)


def summarised(found: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Per text the number of runs, the run with most periods (then the first, then the shortest period), and digests of all results."""
    most = F.array_max(F.transform("runs", lambda r: F.struct((r.length / r.period).alias("periods"), -r.start, -r.period, r.start, r.length, r.period)))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    best = found.select("*", most.alias("_most"))
    return best.select(
        id_column,
        F.size("runs").cast("long").alias("n_runs"),
        *(F.col(f"_most.{name}").alias(name) for name in ("start", "length", "period")),
        F.expr("1000 * _most.length div _most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
