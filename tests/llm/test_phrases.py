import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from coinpulse.llm.phrases import _score, phrases
from tests.llm.texts import ODD, documents, words


def brute_force(rows, least, most=2000):
    """The ranked phrases by counting every run of up to three words."""
    f, n = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            w = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(w)
            for k in (1, 2, 3):
                f[lang].update(tuple(w[i : i + k]) for i in range(len(w) - k + 1))
    out = []
    for lang, counts in f.items():
        longer = defaultdict(int)
        for p, a in counts.items():
            if len(p) == 3 and a >= least:
                for part in (p[:2], p[1:]):
                    longer[part] = max(longer[part], a)
        scored = []
        for p, a in counts.items():
            if len(p) > 1 and a >= least and not (100 * longer[p] >= 50 * a and p in longer):
                score, _, left, right = min((10**6 * a * a // (counts[p[:k]] * counts[p[k:]]), k, counts[p[:k]], counts[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i + 1, p.decode(), -a, left, right, n[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:most])]
    return sorted(out)


def chatter(n):
    """Texts of few words with set phrases, marks between and after words, and capitals."""
    draw = random.Random(3)
    sets = [words(i, draw.choice([2, 3, 4]), size=400) for i in range(30)]
    for i in range(n):
        text = ""
        for _ in range(draw.randint(1, 60)):
            part = draw.choice(sets) if draw.random() < 0.4 else words(draw.randrange(10**9), 1, size=60)
            part = [w.capitalize() if draw.random() < 0.1 else w for w in part]
            text += " ".join(part) + draw.choice([" ", " ", "  ", "\t", ", ", ". ", "\n", "!?", " é", "\x0b"])
        yield i, text, draw.choice(["en", "fr", None, "und"])


def test_equals_brute_force(spark):
    rows = [*chatter(300), *((i, text, "en") for i, text in ODD)]
    docs = documents(spark, rows).repartition(4)
    for least, most in ((10, 2000), (3, 40)):
        found = sorted(map(tuple, phrases(docs, least=least, most=most).collect()))
        assert found == brute_force(rows, least, most)
        assert len(found) > 100


def test_words_that_name_a_language_stay_apart(spark):
    rows = [(i, f"la casa de en. {lang}. {lang}", lang) for i in range(20) for lang in ("de", "en", "fr")]
    found = sorted(map(tuple, phrases(documents(spark, rows).coalesce(1)).collect()))
    assert found == brute_force(rows, 10)


def test_scores_stay_exact_beyond_64_bits(spark):
    rows = [(3 * 10**9 + 1, 7 * 10**9, 9 * 10**9 + 3), (10**15, 10**15, 10**15 + 1), (10, 10, 10), (10**15, 10**15, 10**15)]
    found = spark.createDataFrame(rows, "a long, l long, r long").select("*", _score(F.col("a"), F.col("l"), F.col("r"))).collect()
    assert [r[3] for r in found] == [10**6 * a * a // (left * right) for a, left, right in rows]


def test_empty_table(spark):
    assert phrases(documents(spark, [(1, "a")]).limit(0)).count() == 0
    assert phrases(documents(spark, [(1, None), (2, "")])).count() == 0
