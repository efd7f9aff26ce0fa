import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest

from coinpulse.llm.personal_data import EXAMPLES, ShapeField, find_personal_data, mask_personal_data, pattern_spans, word_shapes
from coinpulse.llm.words import blocks
from tests.llm.texts import ODD, documents

# All addresses and numbers here are made up for the tests.
TEXT = "Call +1 (555) 010-0199 or write to jo.roe@mail.example.org, host 192.0.2.300 or 192.0.2.30, card 4000 0000 0000 0002."


def test_patterns_drop_failing_matches_without_a_second_try():
    found = [(kind, TEXT[a:b]) for a, b, kind in pattern_spans(TEXT)]
    assert found == [("phone", "+1 (555) 010-0199"), ("email", "jo.roe@mail.example.org"), ("ip", "192.0.2.30"), ("card", "4000 0000 0000 0002")]
    assert pattern_spans("4000 0000 0000 0003 and +12 34") == []
    assert pattern_spans("é a@b.co") == [(2, 8, "email")]


def test_addresses_and_hosts_equal_plain_patterns():
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"}
    draw = random.Random(1)
    for _ in range(20_000):
        text = "".join(draw.choices("ab1.@-_% 2é", weights=[4, 2, 6, 6, 3, 1, 1, 1, 1, 1, 1], k=draw.randint(1, 40)))
        found = pattern_spans(text)
        for kind, pattern in plain.items():
            expected = [m.span() for m in re.finditer(pattern, text) if kind == "email" or all(int(p) <= 255 for p in m[0].split("."))]
            assert [(a, b) for a, b, k in found if k == kind] == expected, text


@pytest.mark.parametrize("text", ["7" * 1_000_000, "@" + "a" * 1_000_000, "a" * 500_000 + "@" + "b" * 500_000, "999." * 250_000, "+1" + "(" * 1_000_000, "a@" * 500_000])
def test_a_megabyte_of_one_kind_takes_seconds(text):
    began = time.process_time()
    assert pattern_spans(text) == []
    assert time.process_time() - began < 10


def test_labels_are_the_best_of_each_whole_text():
    """The search over whole texts, word by word, gives the same labels wherever a span stands."""
    field, draw = ShapeField(EXAMPLES), random.Random(2)
    pieces = ["call (555) 010-0123 today,", 'token = "00ff11ee22dd33cc44bb55aa66997788aabbccdd" was', "the sea", "jo (at) example (dot) org", "12 of 10.", "+44 20 7946 0000", "x = y"]
    texts = [" ".join(draw.choices(pieces, k=draw.randint(0, 60))) for _ in range(60)]
    block = next(blocks(pa.array(texts)))
    labels, shapes = field.label(block), word_shapes(block)
    assert (labels > 0).sum() > 100
    for row in range(block.size):
        own = shapes[block.rows == row]
        if not len(own):
            continue
        emit = field.scores[1][own].copy()
        emit[1:] += field.scores[0][own[:-1]]
        emit[:-1] += field.scores[2][own[1:]]
        best = emit[0]
        for t in range(1, len(own)):
            best = (best[:, None] + field.between).max(axis=0) + emit[t]
        picked = labels[block.rows == row]
        score = emit[np.arange(len(own)), picked].sum() + field.between[picked[:-1], picked[1:]].sum()
        assert score == pytest.approx(best.max(), abs=1e-3)


def test_the_field_adds_what_no_pattern_covers(spark):
    text = 'then he said call (555) 010-0123 today, and token = "00ff11ee22dd33cc44bb55aa66997788aabbccdd" was in the file'
    row = find_personal_data(documents(spark, [(1, text)])).first()
    assert row.base == []
    assert {s.kind for s in row.spans} == {"phone", "secret"}
    assert any(text[s.start : s.end] == "(555) 010-0123" for s in row.spans)


def test_masked_text_keeps_the_rest(spark):
    docs = documents(spark, [(1, TEXT), (2, None), (3, "nothing here")]).selectExpr("*", "'x' AS spans")
    masked = {r.doc_id: r for r in mask_personal_data(docs).collect()}
    assert masked[1].text == "Call <phone> or write to <email>, host 192.0.2.300 or <ip>, card <card>."
    assert (masked[2].text, masked[3].text, masked[1].spans) == (None, "nothing here", "x")


def test_odd_documents(spark):
    rows = find_personal_data(documents(spark, ODD)).collect()
    assert len(rows) == len(ODD)
    assert all(r.base == r.spans == [] for r in rows)
    assert find_personal_data(documents(spark, [])).count() == 0
