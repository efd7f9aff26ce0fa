import hashlib
import random
import re

from coinpulse.llm.periodic_runs import guaranteed_overlap, periodic_runs, summarised
from tests.llm.texts import ODD, documents, words


def brute_force(text, shortest=24):
    """Every run, by trying all periods, and the words that are left."""
    found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs, kept = [], [True] * len(found)
    for period in range(1, len(found) // 3 + 1):
        start = 0
        while start + period < len(found):
            end = start + period
            while end < len(found) and found[end] == found[end - period]:
                end += 1
            smaller = any(all(found[i] == found[i - p] for i in range(start + p, end)) for p in range(1, period))
            if end - start >= max(shortest, 3 * period) and not smaller:
                runs.append((start, end - start, period))
                kept[start + period : end] = [False] * (end - start - period)
            start = max(end - period + 1, start + 1)
    return sorted(runs, key=lambda r: (r[0], r[2])), " ".join(w for w, k in zip(found, kept) if k)


def repetitive(seed):
    """A text of few different words in which stretches repeat, some broken off or altered."""
    draw, text = random.Random(seed), []
    while len(text) < draw.choice([30, 90, 200]):
        cycle = words(draw.randrange(10**6), draw.choice([1, 2, 3, 5, 8, 17, 33]), size=draw.choice([2, 3, 500]))
        text += (cycle * draw.randint(1, 9))[: draw.randint(1, 120)]
        if draw.random() < 0.5:
            text[draw.randrange(len(text))] = "other"
    return draw.choice([" ", "\n", "  \t"]).join(text)


def test_runs_equal_brute_force(spark):
    rows = [(i, repetitive(i)) for i in range(300)] + [r for r in ODD if r[0] != 5]
    found = periodic_runs(documents(spark, rows).coalesce(1)).collect()
    assert sum(len(r.runs) for r in found) > 200
    for (i, text), row in zip(rows, found):
        runs, collapsed = brute_force(text)
        assert (row.doc_id, [tuple(r) for r in row.runs], row.collapsed) == (i, runs, collapsed)


def test_overlap_is_the_least_of_all_periods():
    assert guaranteed_overlap(24) == 16
    assert all(max(24, 3 * period) - period >= 16 for period in range(1, 1000))


def test_a_very_long_run_is_found_whole(spark):
    cycle = words(1, 40_000, size=5000)
    row = summarised(periodic_runs(documents(spark, [(1, " ".join(cycle * 4)), (2, "word " * 300_000)]))).orderBy("doc_id").collect()
    assert (row[0].n_runs, row[0].start, row[0].length, row[0].period) == (1, 0, 160_000, 40_000)
    assert (row[1].length, row[1].period, row[1].exponent_milli) == (300_000, 1, 300_000_000)
    assert row[1].collapsed_sha256 == hashlib.sha256(b"word").hexdigest()


def test_summary_names_the_run_with_most_periods(spark):
    text = " ".join(["a"] * 24 + ["x"] + ["b", "c"] * 12 + ["y"] + ["d"] * 24)
    first, none = summarised(periodic_runs(documents(spark, [(1, text), (2, None)]).coalesce(1))).collect()
    assert (first.n_runs, first.start, first.length, first.period, first.exponent_milli) == (3, 0, 24, 1, 24_000)
    assert first.runs_sha256 == hashlib.sha256(b"0,24,1\n25,24,2\n50,24,1\n").hexdigest()
    assert (none.n_runs, none.start, none.exponent_milli) == (0, None, None)
    assert none.runs_sha256 == none.collapsed_sha256 == hashlib.sha256(b"").hexdigest()


def test_empty_table_and_other_columns(spark):
    docs = documents(spark, [(1, "a")]).withColumnRenamed("source", "runs")
    assert periodic_runs(docs.limit(0)).count() == 0
    assert periodic_runs(docs).columns == ["doc_id", "runs", "collapsed"]
    assert [r.doc_id for r in periodic_runs(docs).collect()] == [1]
