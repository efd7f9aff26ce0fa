import numpy as np

from coinpulse.llm.neighbours import chi_square_quantile, nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, score double"


def table(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], 0.0) for i, v in rows], SCHEMA)


def brute_force(rows, queries, k):
    ids, vectors = np.array([i for i, _ in rows]), np.array([v for _, v in rows], np.float32).astype(float)
    out = {}
    for i, v in zip(ids, vectors):
        if i in queries:
            scores = vectors @ v
            order = [j for j in np.lexsort((ids, -scores)) if ids[j] != i][:k]
            out[i] = [(ids[j], scores[j]) for j in order]
    return out


def test_chi_square_quantile():
    assert abs(chi_square_quantile(0.95, 8) - 15.507) < 0.001


def test_recall_over_many_leaves(spark):
    random = np.random.default_rng(3)
    centres = random.normal(size=(40, 16))
    rows = [(i, centres[i % 40] + random.normal(scale=0.4, size=16)) for i in range(6000)]
    vectors = table(spark, rows).repartition(4)
    found = nearest_neighbours(vectors.where("vec_id % 50 = 0"), vectors, k=10, leaf_rows=128).toPandas()
    expected = brute_force(rows, set(range(0, 6000, 50)), 10)
    assert found.groupby("query_id").size().eq(10).all() and found.query_id.nunique() == 120
    hits = [len({i for i, _ in expected[q]} & set(rows.vec_id)) / 10 for q, rows in found.groupby("query_id")]
    assert np.mean(hits) >= 0.9
    truth = {i: np.asarray(v, np.float32).astype(float) for i, v in rows}
    assert all(abs(truth[q] @ truth[v] - s) < 1e-9 for q, v, s in zip(found.query_id, found.vec_id, found.score))


def test_copies_ties_and_unusable_vectors(spark):
    random = np.random.default_rng(4)
    good = [(i, [1, 0, 2]) for i in range(30)] + [(i, random.integers(-2, 3, 3) + [0, 0, 5]) for i in range(30, 60)]
    bad = [(100, None), (101, [0, 0, 0]), (102, [1, None, 1]), (103, [float("nan"), 1, 1]), (104, [float("inf"), 1, 1]), (105, [1, 2]), (None, [1, 1, 1])]
    vectors = table(spark, good + bad)
    found = nearest_neighbours(vectors, vectors, k=5).orderBy("query_id", "rank").toPandas()
    expected = brute_force(good, set(range(60)), 5)
    assert set(found.query_id) == set(range(60))
    for query, rows in found.groupby("query_id"):
        assert list(rows.vec_id) == [i for i, _ in expected[query]]
        assert list(rows["rank"]) == [1, 2, 3, 4, 5]


def test_few_or_no_vectors(spark):
    few = table(spark, [(1, [1, 2]), (2, [2, 1])])
    assert nearest_neighbours(few, few).count() == 2
    assert nearest_neighbours(few.limit(0), few.limit(0)).count() == 0


def test_a_query_given_twice_counts_once(spark):
    vectors = table(spark, [(i, [i + 1, 1]) for i in range(6)])
    asked = table(spark, [(2, [3, 1])] * 3)
    found = nearest_neighbours(asked, vectors, k=2).orderBy("rank").collect()
    assert [(r.rank, r.vec_id) for r in found] == [(1, 5), (2, 4)]
