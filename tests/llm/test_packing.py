import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from coinpulse.llm.packing import bucket_bounds, length_buckets, pack_documents
from tests.llm.texts import ODD, documents


@pytest.mark.parametrize("seed", range(8))
def test_bounds_pad_least(seed):
    random = np.random.default_rng(seed)
    longest = np.sort(random.choice(500, 9, replace=False)) + 1
    rows = random.integers(1, 50, 9)
    tokens = rows * longest - random.integers(0, 5, 9)

    def padding(bounds):
        own = np.array([min(b for b in bounds if b >= x) for x in longest])
        return (own * rows - tokens).sum()

    ways = (c + (longest[-1],) for n in range(4) for c in itertools.combinations(longest[:-1], n))
    assert padding(bucket_bounds(longest, rows, tokens, 4)) == min(map(padding, ways))


def test_batches_hold_every_row_within_the_budget(spark):
    lengths = spark.range(3000).select(F.col("id").alias("doc_id"), (F.pmod(F.xxhash64("id"), F.lit(700)) + F.when(F.col("id") == 5, 9000).otherwise(0)).alias("n_tokens"))
    lengths = lengths.unionByName(spark.createDataFrame([(7, None), (7, None), (None, 3)], "doc_id long, n_tokens long"))
    rows = length_buckets(lengths, buckets=5, batch_tokens=4000).toPandas()
    assert len(rows) == 3003 and rows.bucket_tokens.nunique() <= 5
    assert (rows.bucket_tokens >= rows.n_tokens).all()
    batches = rows.groupby(["bucket_tokens", "batch"]).size().reset_index(name="n")
    assert ((batches.n * batches.bucket_tokens <= 4000) | (batches.n == 1)).all()
    full = batches.groupby("bucket_tokens").n.agg(["max", "sum", "size"])
    assert (full["size"] == -(-full["sum"] // full["max"])).all()  # only the last batch of a bucket is not full


def test_odd_documents(spark):
    rows = pack_documents(documents(spark, ODD)).toPandas()
    assert len(rows) == len(ODD)
    assert rows[rows.doc_id.isin([1, 2])].n_tokens.tolist() == [0, 0]
    assert rows[rows.doc_id == 5].n_tokens.item() >= 200_000
    assert pack_documents(documents(spark, [])).count() == 0
