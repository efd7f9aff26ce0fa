"""Length buckets that minimise padding, filled with batches under a token budget."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coinpulse.llm.tables import field_like, keep, numbered, read_table

#: How a byte-pair vocabulary given as ranks cuts text into pieces.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def token_counts(docs: DataFrame, ranks_path: str, id_column: str = "doc_id") -> DataFrame:
    """Tokens of every whole text under a byte-pair vocabulary; a null text has 0.

    The vocabulary file (one ``base64 rank`` line per token) is read here and
    sent along, so executors need no copy of it.
    """
    with open(ranks_path, "rb") as lines:
        vocabulary = docs.sparkSession.sparkContext.broadcast(lines.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.value.splitlines())}
        encode = tiktoken.Encoding("packing", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        for batch in batches:
            counts = [len(encode(text.as_py() or "")) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())], [id_column, "n_tokens"])

    schema = T.StructType([field_like(docs, id_column), T.StructField("n_tokens", T.LongType())])
    return docs.select(id_column, "text").mapInArrow(count, schema)


def bucket_bounds(longest: np.ndarray, rows: np.ndarray, tokens: np.ndarray, buckets: int) -> list[int]:
    """Upper lengths of the ``buckets`` length ranges that pad the histogram least.

    The histogram has ascending bins with their longest text, rows and tokens.
    ``least[j]`` is the smallest padding of the first j bins; each further bucket
    is placed best given the best placement of those before it.
    """
    n = len(longest)
    if not n:
        return []
    n_rows, n_tokens = np.r_[0, np.cumsum(rows)].astype(float), np.r_[0, np.cumsum(tokens)].astype(float)
    # padding[i, j]: bins i..j in one bucket as long as bin j's longest text
    padding = longest[None, :] * (n_rows[1:][None, :] - n_rows[:-1][:, None]) - (n_tokens[1:][None, :] - n_tokens[:-1][:, None])
    padding[np.tril_indices(n, -1)] = np.inf
    least, choices = np.r_[0.0, np.full(n, np.inf)], []
    best, used = np.inf, 0
    for k in range(min(buckets, n)):
        costs = least[:-1][:, None] + padding
        start = costs.argmin(axis=0)
        choices.append(start)
        least = np.r_[np.inf, costs[start, np.arange(n)]]
        if least[-1] < best:
            best, used = least[-1], k
    bounds, end = [], n - 1
    for k in range(used, -1, -1):
        bounds.append(int(longest[end]))
        end = choices[k][end] - 1
    return bounds[::-1]


def length_buckets(
    lengths: DataFrame, id_column: str = "doc_id", length_column: str = "n_tokens", buckets: int = 16, batch_tokens: int = 65_536, seed: int = 29
) -> DataFrame:
    """Place every text in a length bucket and a batch of at most ``batch_tokens`` padded tokens.

    The histogram covers all rows. Lengths share a bin when they agree in their
    leading six bits, which bounds it at a few thousand bins for any table and
    keeps a bucket's length within 2% of the best one. A text longer than the
    budget is kept whole in a batch of its own. Within a bucket, texts follow a
    seeded hash order. Null lengths count as 0; repeated rows are placed one by
    one; an empty table gives an empty result.

    Returns the id, ``n_tokens``, ``bucket_tokens`` (the padded length) and ``batch``
    (numbered from 0 within the bucket).
    """
    rows = lengths.select(id_column, F.coalesce(F.col(length_column), F.lit(0)).cast("long").alias("n_tokens"))
    length = F.col("n_tokens")
    step = F.pow(F.lit(2.0), F.greatest(F.floor(F.log2(F.greatest(length, F.lit(1)))) - 5, F.lit(0)))
    bins = rows.groupBy((F.floor(length / step) * step).alias("bin")).agg(
        F.max(length).alias("longest"), F.count("*").alias("rows"), F.sum(length).alias("tokens")
    )
    histogram = bins.orderBy("longest").toPandas()
    bounds = bucket_bounds(*(histogram[c].to_numpy() for c in ("longest", "rows", "tokens")), buckets)
    over = F.array(*[F.lit(b) for b in bounds]) if bounds else F.array(F.lit(0))
    bucket = F.array_min(F.filter(over, lambda bound: bound >= length))
    placed = numbered(rows.withColumn("bucket_tokens", bucket.cast("long")), ["bucket_tokens"], F.xxhash64(F.lit(seed), F.col(id_column)), [id_column, "n_tokens"], "place")
    fits = F.greatest(F.floor(F.lit(batch_tokens) / F.greatest("bucket_tokens", F.lit(1))), F.lit(1))
    return placed.select(id_column, "n_tokens", "bucket_tokens", F.floor(F.col("place") / fits).cast("long").alias("batch"))


def pack_documents(docs: DataFrame, ranks_path: str | None = None, **options) -> DataFrame:
    """Count tokens and batch whole documents; the vocabulary defaults to the one in ``TOKENIZER_DIR``."""
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return length_buckets(keep(token_counts(docs, path)), **options)


def training_batches(spark, source_dir: str) -> DataFrame:
    """Length bucket and batch of every document."""
    return pack_documents(read_table(spark, source_dir, "documents"))
