import itertools
import random

import pytest

from coinpulse.llm.near_duplicates import near_duplicate_classes
from tests.llm.texts import ODD, documents, words


def runs(text):
    split = text.split()
    return frozenset(tuple(split[i : i + 5]) for i in range(max(1, len(split) - 4)))


def brute_force(rows):
    """Smallest id of each text's class by comparing all pairs."""
    parent = {i: i for i, _ in rows}

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    sets = [(i, runs(text)) for i, text in rows]
    for (i, a), (j, b) in itertools.combinations(sets, 2):
        if len(a & b) >= 0.8 * len(a | b):
            low, high = sorted((find(i), find(j)))
            parent[high] = low
    return {i: find(i) for i, _ in rows}


def corpus():
    """Originals with copies and edits, chains of edits, and many texts that quote one long passage."""
    draw, rows = random.Random(5), []
    passage = words(999, 60)

    def edited(text, n):
        out = list(text)
        for _ in range(n):
            out[draw.randrange(len(out))] = f"w{draw.random()}"
        return out

    for k in range(40):
        text = words(k, draw.randint(40, 300))
        rows.append(text)
        rows += [edited(text, draw.randint(0, 3)) for _ in range(k % 5)]
    chain = words(500, 300)
    for _ in range(8):
        chain = edited(chain, 4)
        rows.append(chain)
    for k in range(120):
        rows.append(words(2000 + k, 35) + passage)
        if k % 10 == 0:
            rows.append(edited(rows[-1], 1))
    rows += [words(7, 50)] * 60
    return [(i, " ".join(text)) for i, text in enumerate(rows)]


@pytest.mark.parametrize("few", [24, 2])
def test_classes_equal_brute_force(spark, few):
    rows = corpus()
    found = {r.doc_id: r.class_id for r in near_duplicate_classes(documents(spark, rows), few=few).collect()}
    assert found == brute_force(rows)


def test_near_copies_are_found_among_texts_of_one_template(spark):
    template, rows = words(1, 100), []
    for k in range(80):  # texts are similar to 0.70, the two of a pair to 0.81
        rows += [template + words(100 + k, 9) + words(1000 + 2 * k + i, 12) for i in range(2)]
    rows = [(i, " ".join(text)) for i, text in enumerate(rows)]
    found = {r.doc_id: r.class_id for r in near_duplicate_classes(documents(spark, rows), few=2).collect()}
    assert found == brute_force(rows) == {i: i - i % 2 for i in range(160)}


def test_counted_runs_tell_repetition_apart(spark):
    docs = documents(spark, [(1, "a b c d e " * 20), (2, "a b c d e " * 3)])
    assert {r.class_id for r in near_duplicate_classes(docs).collect()} == {1}
    assert {r.class_id for r in near_duplicate_classes(docs, count_repeats=True).collect()} == {1, 2}


def test_odd_documents(spark):
    docs = documents(spark, [*ODD, (9, "one"), (10, "ONE")]).selectExpr("*", "1 AS id", "2 AS key", "3 AS class")
    rows = sorted(((r.doc_id, r.class_id) for r in near_duplicate_classes(docs).collect()), key=str)
    assert rows == sorted([(1, 1), (2, 2), (3, 3), (4, 4), (4, 4), (None, None), (5, 5), (6, 6), (9, 4), (10, 10)], key=str)
    assert near_duplicate_classes(documents(spark, [])).count() == 0
