import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from coinpulse.llm.repeated_passages import drop_repeated_passages
from coinpulse.llm.sketch import frequent_items
from coinpulse.llm.words import blocks
from tests.llm.texts import ODD, documents, words


def brute_force(texts, window):
    """Words, removed words and kept text of each text, by counting every window."""
    split = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]
    counts = Counter(tuple(t[i : i + window]) for t in split for i in range(len(t) - window + 1))
    for t in split:
        gone = {i + k for i in range(len(t) - window + 1) if counts[tuple(t[i : i + window])] > 1 for k in range(window)}
        yield len(t), len(gone), " ".join(w for i, w in enumerate(t) if i not in gone)


def sharing(n, size):
    """Texts that share passages of 20 to 90 words, some altered in one word, some twice in one text."""
    draw = random.Random(4)
    shared = [words(1000 + i, draw.randint(20, 90), size=size) for i in range(12)]
    for i in range(n):
        text = []
        for _ in range(draw.randint(0, 4)):
            text += words(draw.randrange(10**9), draw.randint(0, 60), size=size)
            passage = list(draw.choice(shared))
            if draw.random() < 0.3:
                passage[draw.randrange(len(passage))] = "altered"
            text += passage
        yield i, draw.choice([" ", "\n"]).join(text)


def check(spark, rows, window):
    found = drop_repeated_passages(documents(spark, rows).repartition(5), window=window).collect()
    expected = ((i, *result) for (i, _), result in zip(rows, brute_force([text for _, text in rows], window)))
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)
    return sum(r.n_removed for r in found)


def test_equals_brute_force(spark):
    rows = list(sharing(200, 3000)) + [r for r in ODD if r[0] != 5] + [(900 + i, " ".join(words(7, 50))) for i in range(30)]
    assert check(spark, rows, 35) > 1000
    assert check(spark, rows[:60], 5) > 1000


def test_periodic_and_very_long_texts(spark):
    few = [(i, " ".join(words(i, 200, size=2))) for i in range(5)]
    assert check(spark, [*few, (6, "same " * 36), (7, "same " * 35), ODD[6], ODD[6]], 35) > 0


def test_single_texts_keep_their_words(spark):
    rows = [(i, " ".join(words(i, 300))) for i in range(50)]
    assert check(spark, rows, 35) == 0
    assert drop_repeated_passages(documents(spark, rows).limit(0)).count() == 0


def test_sketch_never_misses(spark):
    docs = documents(spark, [(i, " ".join(words(i, 400, size=300))) for i in range(40)])
    sketch = frequent_items(docs.select("text").repartition(7), lambda batch: (b.word_hashes for b in blocks(batch.column(0))), least=50, most_cells=1 << 15)
    counts = Counter(w for r in docs.collect() for w in r.text.split())
    hashes = next(blocks(pa.array([" ".join(counts)]))).word_hashes
    often = np.array([n >= 50 for n in counts.values()])
    passed = sketch.may_hold(hashes)
    assert passed[often].all() and 0 < often.sum() and passed.sum() < 1.1 * often.sum() + 5
