import numpy as np
import pytest
from pyspark.sql import functions as F

from coinpulse.llm.mixing import mix_sources, source_targets
from tests.llm.texts import ODD, documents


def filled(sizes, weights, epochs):
    """Reshare the excess of full sources until none is above its cap."""
    target, full = np.zeros(len(sizes)), np.zeros(len(sizes), bool)
    while True:
        rest = sizes.sum() - (epochs * sizes)[full].sum()
        target = np.where(full, epochs * sizes, rest * weights / weights[~full].sum() if (~full).any() else 0)
        over = ~full & (target > epochs * sizes)
        if not over.any():
            return target
        full |= over


@pytest.mark.parametrize("seed", range(5))
def test_targets_equal_repeated_resharing(spark, seed):
    sizes = np.random.default_rng(seed).lognormal(5, 2, 11).astype(int) + 1
    table = spark.createDataFrame([(f"s{i:02}", int(s)) for i, s in enumerate(sizes)], "source string, source_size long")
    found = source_targets(table).orderBy("source").toPandas().target
    np.testing.assert_allclose(found, filled(sizes, np.resize([5.0, 2.0, 1.0], 11), 3))


def test_sources_reach_their_targets_the_same_way_each_time(spark):
    shares = {"a": 3000, "b": 300, None: 900, "c": 50}
    rows = [(i, "word " * (1 + i % 7), None, s) for i, s in enumerate(s for s, n in shares.items() for _ in range(n))]
    docs = documents(spark, rows).selectExpr("*", "1 AS whole", "2 AS last_draw", "3 AS target")
    mixed = mix_sources(docs.repartition(7)).withColumn("size", F.size(F.split(F.trim("text"), " ")))
    found = mixed.toPandas()
    assert len(found) == len(rows) and found.mix_copies.between(0, 3).all() and set(found.whole) == {1}
    for _, own in found.groupby("source", dropna=False):
        assert abs((own["size"] * own.mix_copies).sum() - own.mix_target.iloc[0]) <= 7
    again = mix_sources(docs.repartition(3)).toPandas()
    assert dict(zip(found.doc_id, found.mix_copies)) == dict(zip(again.doc_id, again.mix_copies))


def test_odd_documents(spark):
    assert mix_sources(documents(spark, ODD)).count() == len(ODD)
    assert mix_sources(documents(spark, [(1, None), (2, "")])).count() == 2
    assert mix_sources(documents(spark, [])).count() == 0
