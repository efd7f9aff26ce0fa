import re
from collections import Counter

import numpy as np

from coinpulse.llm.rule_statistics import COUNTS, IsolationForest, judge_quality, rule_statistics
from tests.llm.texts import ODD, documents, words


def brute_force(text):
    text = text or ""
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(found[i : i + 5]) for i in range(len(found) - 4)]
    counts, repeated = Counter(windows), set()
    for i, window in enumerate(windows):
        if counts[window] > 1:
            repeated.update(range(i, i + 5))
    return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_counts_equal_brute_force(spark):
    random = np.random.default_rng(2)
    marks = [" ", "\n", "\n\n", "\t", "# ", " é ", " | "]
    rows = list(ODD)
    for i in range(10, 200):
        some = words(i, int(random.integers(1, 80)), size=int(random.choice([3, 8, 1000])))
        rows.append((i, "".join(w + random.choice(marks) for w in some)))
    found = rule_statistics(documents(spark, rows).coalesce(1)).collect()
    assert [(r.doc_id, *(r[c] for c in COUNTS)) for r in found] == [(i, *brute_force(text)) for i, text in rows]


def test_forest_sets_outliers_apart():
    random = np.random.default_rng(1)
    forest = IsolationForest(random.normal(size=(2000, 3)))
    assert forest.score(np.array([[8.0, -8.0, 8.0]]))[0] > forest.score(random.normal(size=(500, 3))).max()


def test_labels_set_the_threshold(spark):
    good = [(i, " ".join(words(i, 60))) for i in range(300)]
    bad = [(i, " ".join(w.upper() + "!$#&"[: i % 5] * (i % 7) for w in words(i, 60))) for i in range(300, 310)]
    docs = documents(spark, good + bad + ODD[:3])
    labels = spark.createDataFrame([(i, int(i < 300)) for i in range(0, 310, 2)], "doc_id long, quality int")
    kept = {(r.doc_id, r.n_words): r.kept for r in judge_quality(docs, labels).collect()}
    assert sum(kept[i, 60] for i in range(300)) >= 295
    assert sum(kept[i, 60] for i in range(300, 310)) <= 2
    assert not kept[3, 0]
    unlabelled = judge_quality(docs, labels.limit(0))
    assert unlabelled.where("kept = base_failed").count() == 0
    assert judge_quality(docs.limit(0), labels).count() == 0
