"""Operators against brute-force versions on small random inputs with hot keys, nulls and ties."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from coinpulse.operators.asof import asof_latest
from coinpulse.operators.graph import connected_components
from coinpulse.operators.sequence import consecutive_runs, previous_value
from coinpulse.plans.feed_reports import lower_median


def _random_series(seed, n=400):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        # One hot key holds about a third of the rows; some keys and times are null.
        key = "hot" if rnd.random() < 0.35 else rnd.choice(["a", "b", "c", None])
        day = rnd.choice([1, 2, 3, 4, None]) if rnd.random() < 0.95 else None
        ts = None if day is None else f"2024-01-0{day} {rnd.randint(0, 23):02d}:00:00"
        price = rnd.choice([1.0, 2.0, 3.0, float(rnd.randint(1, 50))])
        rows.append((key, ts, price))
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_previous_value_matches_plain_window(spark, seed):
    df = spark.createDataFrame(_random_series(seed), "k string, t string, p double").withColumn(
        "t", F.col("t").cast("timestamp_ntz")
    )
    order = ["t", "p"]
    got = previous_value(df, ["k"], order, "p", "prev")
    w = Window.partitionBy("k").orderBy(*[F.col(o).asc_nulls_last() for o in order])
    want = df.withColumn("prev", F.lag("p").over(w))
    assert sorted(map(str, got.select("k", "t", "p", "prev").collect())) == sorted(
        map(str, want.select("k", "t", "p", "prev").collect())
    )


def test_asof_latest_matches_brute_force(spark):
    rnd = random.Random(7)
    facts = [(rnd.choice(["hot", "hot", "a", "b"]), f"2024-01-0{rnd.randint(1, 5)} {rnd.randint(0, 23):02d}:00:00",
              rnd.choice([None, "x", "y"]), float(rnd.randint(1, 9))) for _ in range(300)]
    events = [(i, rnd.choice(["hot", "a", "b", "c"]), f"2024-01-0{rnd.randint(1, 6)} {rnd.randint(0, 23):02d}:30:00")
              for i in range(150)]
    fdf = spark.createDataFrame(facts, "k string, t string, tie string, v double").withColumn("t", F.col("t").cast("timestamp_ntz"))
    edf = spark.createDataFrame(events, "id int, k string, t string").withColumn("t", F.col("t").cast("timestamp_ntz"))
    got = {r.id: (None if r.m is None else (r.m.t, r.m.v)) for r in
           asof_latest(edf, fdf, "k", "t", ["t", "v"], ["tie", "v"], "m").collect()}
    facts_rows = fdf.collect()
    for e in edf.collect():
        cands = [f for f in facts_rows if f.k == e.k and f.t <= e.t]
        if not cands:
            assert got[e.id] is None
            continue
        best = max(cands, key=lambda f: (f.t, f.tie is not None, f.tie or "", f.v))
        assert got[e.id] == (best.t, best.v)


def test_lower_median_is_exact(spark):
    rnd = random.Random(3)
    rows = [(g, rnd.randint(-5, 50)) for g in ("x", "y", "z") for _ in range(rnd.randint(1, 60))]
    df = spark.createDataFrame(rows, "g string, v bigint")
    got = {r.g: r.m for r in lower_median(df, ["g"], "v", "m").collect()}
    by = defaultdict(list)
    for g, v in rows:
        by[g].append(v)
    for g, vals in by.items():
        vals.sort()
        assert got[g] == vals[(len(vals) + 1) // 2 - 1]


def test_connected_components_match_search(spark):
    edges = [("a", "b"), ("b", "c"), ("d", "e"), ("f", "g"), ("g", "h"), ("h", "f"), ("c", "i")]
    both = edges + [(b, a) for a, b in edges]
    df = spark.createDataFrame(both, "src string, dst string")
    got = {r.id: r.component for r in connected_components(df).collect()}
    adj = defaultdict(set)
    for a, b in both:
        adj[a].add(b)
    for start in adj:
        seen, todo = {start}, [start]
        while todo:
            for n in adj[todo.pop()]:
                if n not in seen:
                    seen.add(n)
                    todo.append(n)
        assert got[start] == min(seen)


def test_consecutive_runs(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("a", 4), ("a", 5), ("a", 6), ("b", 2)], "k string, n int")
    runs = consecutive_runs(df, ["k"], "n", "run").groupBy("k", "run").agg(F.count("*").alias("len"))
    assert sorted((r.k, r.len) for r in runs.collect()) == [("a", 2), ("a", 3), ("b", 1)]


def test_number_by_time_matches_one_global_order(spark):
    import datetime as dt
    import random

    from coinpulse.operators.sequence import number_by_time

    # Made-up poll times spread unevenly over several days, including midnight.
    rng = random.Random(11)
    start = dt.datetime(2024, 1, 1)
    times = sorted({start + dt.timedelta(minutes=rng.randrange(0, 6 * 24 * 60)) for _ in range(400)})
    times.append(dt.datetime(2024, 1, 9))
    df = spark.createDataFrame([(t,) for t in times], "fetched_at timestamp_ntz")
    got = {r.fetched_at: r.n for r in number_by_time(df, "fetched_at", "n").collect()}
    assert got == {t: i + 1 for i, t in enumerate(sorted(times))}
