"""Personal data in whole texts: fixed patterns, and a conditional random field for what they miss."""

from __future__ import annotations

import bisect
import itertools
import re
import string
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coinpulse.llm.tables import field_like, read_table
from coinpulse.llm.words import Block, blocks

KINDS = ("email", "ip", "card", "phone")
#: What may stand before the @ of an address, and what must follow it.
MAILBOX = string.ascii_letters + string.digits + "._%+-"
HOST = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}

#: What a word can be. ``secret`` has no pattern; only the field finds it.
LABELS = ("", *KINDS, "secret")

# Made-up sentences; the marked data in them is invented as well.
EXAMPLES = (
    "please write to [email:jane.roe@mail.example.org] before noon",
    "[email:sales@shop.example.com] answers within a day",
    "his address was [email:k.meyer+news@post.example.net], she said",
    "write to [email:lena (at) example (dot) org] instead",
    "the host [ip:10.20.30.40] did not answer",
    "requests came from [ip:192.0.2.17], then stopped",
    "[ip:198.51.100.200] and the others were blocked",
    "she paid with [card:4000 0000 0000 0002] last week",
    "the card [card:4000-0000-0000-0002] was refused",
    "number [card:4000000000000002] has expired",
    "und dann [card:5100000000000008] der die",
    "call [phone:+1 (555) 010-0199] in the morning",
    "his phone is [phone:+44 20 7946 0000] at work",
    "dial [phone:(555) 010-0142] for help",
    "call us at [phone:(555) 010-0177], any time",
    "el [phone:+34 600 000 000] no contesta",
    "tel [phone:+49-30-000000-17] von der",
    "and [secret:password=8f2b7c6d5e4f3a2b1c0d] was in the log",
    "set [secret:password=c0ffee00c0ffee11] first",
    'the [secret:token = "0a1b2c3d4e5f60718293a4b5c6d7e8f901234567"] leaked',
    'found [secret:api_key = "9f8e7d6c5b4a39281706f5e4d3c2b1a0ffeeddcc"] in a file',
    "they left [secret:secret=77aa88bb99cc00dd11ee22ff] there",
    "the rest of the text is about the weather and the sea",
    "In 2019 there were 1,204 of them, up from 980 in 2018.",
    "it costs $12.50 or 11.90 at most",
    "version 2.0.1 came out on 2024-05-17",
    "Licensed under the Apache License, Version 2.0.",
    "see pages 12-14 and 220 (the second part)",
    "THE!! REST!! IS!! NOISE,!! THEY!! SAID!!",
    "and### the*** other$$$ of&&& in%%% that$$$",
    "thonea | ofthat | ereand, | within | Ofre.",
    "The well-known (and old) co-operative opened at 10:30",
    "x = y + 1 and a = b",
    "die größte Übersicht für den Fluß",
    "éleau que la forêt était déjà",
    "çç ê è éé, ßß ñ ó. À la Œ",
    "Ñí,&&& cióntaosta### asraez$$$ ê éêç",
    "ÉÈ!! ÇÊ!! ÄÖÜ!! SSÄ!!",
    "He scored 3 of 10, then 7 of 10.",
    "the total = 42 for now",
    "http://www.example.com/page?id=12 has more",
    "commit hash 0a1b2c3d4e5f60718293a4b5c6d7e8f901234567 was merged",
    "die Donaudampfschifffahrt und ciónciónadociónmente ertionorthesanin",
    "internationalisation fromhendbleinion of counterrevolutionaries",
)

#: Marks that don't belong to a span at either end.
OUTER = " \t\r\n\v\f,.;:!?\"'=#*$%&|<>"

_MARKS = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"@", b".", b"+", b"()-", b"=", b"\"'", bytes(range(0x80, 0x100))]
_FLAGS = sum(np.isin(np.arange(256), list(marks)).astype(np.int32) << i for i, marks in enumerate(_MARKS))
_N_FLAGS = len(_MARKS)
_LENGTHS = np.array([3, 6, 10, 16, 24])
_DIGITS = np.array([1, 2, 3, 4, 5, 10, 14, 20])
_SHAPES = (1 << _N_FLAGS) * (len(_LENGTHS) + 1) * (len(_DIGITS) + 1)


def word_shapes(block: Block) -> np.ndarray:
    """A number per word for the kinds of characters, the length and the count of digits it has."""
    if not len(block.starts):
        return np.zeros(0, np.int64)
    digits = np.append(0, np.cumsum((block.data >= 0x30) & (block.data < 0x3A)))
    flags = np.bitwise_or.reduceat(_FLAGS[block.data], np.stack([block.starts, np.minimum(block.ends, len(block.data) - 1)], 1).ravel())[::2]
    if block.ends[-1] == len(block.data):  # reduceat cannot name the end of the data as a bound
        flags[-1] = np.bitwise_or.reduce(_FLAGS[block.data[block.starts[-1] :]])
    length = np.searchsorted(_LENGTHS, block.ends - block.starts, side="right")
    count = np.searchsorted(_DIGITS, digits[block.ends] - digits[block.starts], side="right")
    return (flags.astype(np.int64) * (len(_LENGTHS) + 1) + length) * (len(_DIGITS) + 1) + count


def _shape_features() -> np.ndarray:
    """What each shape says, as columns of 0 and 1; the last column is always 1."""
    shapes = np.arange(_SHAPES)
    shapes, count = np.divmod(shapes, len(_DIGITS) + 1)
    flags, length = np.divmod(shapes, len(_LENGTHS) + 1)
    return np.concatenate(
        [(flags[:, None] >> np.arange(_N_FLAGS)) & 1, length[:, None] == np.arange(len(_LENGTHS) + 1), count[:, None] == np.arange(len(_DIGITS) + 1), np.ones((_SHAPES, 1))],
        axis=1,
    ).astype(np.float64)


def parse_example(line: str) -> tuple[str, list[tuple[int, int, str]]]:
    """Text and marked spans of a line written like ``EXAMPLES``."""
    text, spans, at = "", [], 0
    for found in re.finditer(r"\[(\w+):([^\]]*)\]", line):
        text += line[at : found.start()]
        spans.append((len(text), len(text) + len(found[2]), found[1]))
        text, at = text + found[2], found.end()
    return text + line[at:], spans


class ShapeField:
    """Linear-chain conditional random field over the shapes of a word and its two neighbours."""

    def __init__(self, examples: Sequence[str] = EXAMPLES, steps: int = 400, rate: float = 0.1, decay: float = 2e-3):
        features = _shape_features()
        n, k = len(LABELS), features.shape[1]
        rows = []
        for line in examples:
            text, spans = parse_example(line)
            block = next(blocks(pa.array([text])))
            at = np.frombuffer(text.encode(), np.uint8)
            chars = np.cumsum((at & 0xC0) != 0x80) - 1  # code point of each byte
            labels = [next((LABELS.index(kind) for a, b, kind in spans if chars[s] < b and chars[e - 1] >= a), 0) for s, e in zip(block.starts, block.ends)]
            rows.append((self._stacked(features[word_shapes(block)]), np.array(labels)))
        longest = max(len(labels) for _, labels in rows)
        x = np.zeros((len(rows), longest, 3 * k))
        y = np.zeros((len(rows), longest), int)
        live = np.zeros((len(rows), longest), bool)
        for i, (seen, labels) in enumerate(rows):
            x[i, : len(labels)], y[i, : len(labels)], live[i, : len(labels)] = seen, labels, True
        weights, steps_between = np.zeros((3 * k, n)), np.zeros((n, n))
        moments = [np.zeros_like(p) for p in (weights, weights, steps_between, steps_between)]
        for step in range(1, steps + 1):
            d_weights, d_between = self._slope(x, y, live, weights, steps_between)
            for p, d, m, v in ((weights, d_weights, *moments[:2]), (steps_between, d_between, *moments[2:])):
                d -= decay * p
                m += 0.1 * (d - m)
                v += 0.01 * (d * d - v)
                p += rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        self.between = steps_between
        self.scores = [features @ weights[i * k : (i + 1) * k] for i in range(3)]  # of the word before, itself, after

    @staticmethod
    def _stacked(seen: np.ndarray) -> np.ndarray:
        gap = np.zeros((1, seen.shape[1]))
        return np.concatenate([np.concatenate([gap, seen[:-1]]), seen, np.concatenate([seen[1:], gap])], axis=1)

    @staticmethod
    def _slope(x, y, live, weights, between):
        """Gradient of the mean log-likelihood, by the forward and backward sums."""
        def total(a, axis):
            top = a.max(axis=axis, keepdims=True)
            return np.log(np.exp(a - top).sum(axis=axis)) + top.squeeze(axis)

        emit, (rows, longest) = x @ weights, y.shape
        ahead, behind = emit.copy(), np.zeros_like(emit)
        for t in range(1, longest):
            step = emit[:, t] + total(ahead[:, t - 1, :, None] + between, 1)
            ahead[:, t] = np.where(live[:, t, None], step, ahead[:, t - 1])
        for t in range(longest - 2, -1, -1):
            step = total(between + (emit[:, t + 1] + behind[:, t + 1])[:, None, :], 2)
            behind[:, t] = np.where(live[:, t + 1, None], step, behind[:, t + 1])
        whole = total(ahead[:, -1], 1)
        hot = np.eye(weights.shape[1])[y]
        miss = (hot - np.exp(ahead + behind - whole[:, None, None])) * live[:, :, None]
        d_between = np.zeros_like(between)
        for t in range(1, longest):
            pair = np.exp(ahead[:, t - 1, :, None] + between + (emit[:, t] + behind[:, t])[:, None, :] - whole[:, None, None])
            d_between += ((hot[:, t - 1, :, None] * hot[:, t, None, :] - pair) * live[:, t, None, None]).sum(0)
        return np.einsum("btk,btn->kn", x, miss) / rows, d_between / rows

    def label(self, block: Block) -> np.ndarray:
        """Label of every word of a block by Viterbi's search over each whole text.

        A word that loses more by another label than its two transitions could ever
        win back is 0 in the best labelling. The search runs between such words,
        which split a text without changing the result.
        """
        shapes, rows = word_shapes(block), block.rows
        emit = self.scores[1][shapes]
        linked = rows[1:] == rows[:-1]
        emit[1:] += self.scores[0][shapes[:-1]] * linked[:, None]
        emit[:-1] += self.scores[2][shapes[1:]] * linked[:, None]
        labels = np.zeros(len(shapes), np.int64)
        before, after = self.between - self.between[:, :1], self.between - self.between[:1]
        gain = np.maximum(before.max(axis=0) + after.max(axis=1), 0)  # by label, over any neighbours
        lively = (emit[:, 1:] - emit[:, :1] + gain[1:]).max(axis=1) > 0
        edge = np.append(True, ~linked) if len(rows) else np.zeros(0, bool)
        starts = np.flatnonzero(lively & (edge | ~np.append(False, lively[:-1])[: len(lively)]))
        stops = np.flatnonzero(lively & (np.append(edge[1:], True)[: len(lively)] | ~np.append(lively[1:], False)[: len(lively)])) + 1
        emit[starts] += self.between[0] * ~edge[starts, None]
        last = np.append(edge[1:], True)[: len(lively)]
        emit[stops - 1] += self.between[:, 0] * ~last[stops - 1, None]
        sizes = np.ceil(np.log2(stops - starts))
        for size in np.unique(sizes):  # runs of like length at a time, as they are searched side by side
            self._search(emit, starts[sizes == size], stops[sizes == size], labels)
        return labels

    def _search(self, emit: np.ndarray, starts: np.ndarray, ends: np.ndarray, labels: np.ndarray) -> None:
        """Write the best labels of the runs of words from ``starts`` to ``ends``."""
        longest = int((ends - starts).max())
        best, came = emit[starts].copy(), np.zeros((longest, len(starts), emit.shape[1]), np.int8)
        for t in range(1, longest):
            at = starts + t
            on = at < ends
            ways = best[:, :, None] + self.between
            came[t] = np.where(on[:, None], ways.argmax(axis=1), np.arange(emit.shape[1]))
            best = np.where(on[:, None], ways.max(axis=1) + emit[np.minimum(at, len(emit) - 1)], best)
        pick = best.argmax(axis=1)
        for t in range(longest - 1, -1, -1):
            on = starts + t < ends
            labels[(starts + t)[on]] = pick[on]
            pick = came[t][np.arange(len(pick)), pick]

    def spans(self, block: Block) -> dict[int, list[tuple[int, int, str]]]:
        """Labelled word runs per text of the block, as code-point spans without outer punctuation."""
        labels, found = self.label(block), {}
        hits = np.flatnonzero(labels)
        if not len(hits):
            return found
        points = np.append(0, np.cumsum((block.data & 0xC0) != 0x80))  # code points before each byte
        breaks = (np.diff(hits) > 1) | (np.diff(labels[hits]) != 0) | (np.diff(block.rows[hits]) != 0)
        for part in np.split(hits, np.flatnonzero(breaks) + 1):
            row, a, b = int(block.rows[part[0]]), int(block.starts[part[0]]), int(block.ends[part[-1]])
            piece = bytes(block.data[a:b]).decode()
            kept = piece.strip(OUTER)
            if kept and plausible(LABELS[labels[part[0]]], kept):
                start = int(points[a] - points[block.offsets[row]]) + piece.index(kept)
                found.setdefault(row, []).append((start, start + len(kept), LABELS[labels[part[0]]]))
        return found


def passes_luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from the left, each found from its ``@`` outwards, so that long runs without one cost nothing."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = end + len(text[end:at].rstrip(MAILBOX))
        host = HOST.match(text, at + 1) if start < at else None
        if host:
            yield start, host.end()
        end = host.end() if host else at + 1
        at = text.find("@", end)


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """Spans of the fixed patterns, by start, then in the order of ``KINDS``.

    Matches are taken from the left without overlap within a kind; one that fails
    its check is dropped and not tried again in part. The time is proportional to the text.
    """
    out = [(start, KINDS.index("email"), end) for start, end in _emails(text)]
    for kind, pattern in PATTERNS.items():
        for found in pattern.finditer(text) if kind != "phone" or "+" in text else ():
            if kind == "ip" and any(len(p.lstrip("0")) > 3 or int(p) > 255 for p in found[0].split(".")):
                continue
            if kind in ("card", "phone"):
                digits = re.sub("[^0-9]", "", found[0])
                if not (14 <= len(digits) <= 19 and passes_luhn(digits) if kind == "card" else 10 <= len(digits) <= 15):
                    continue
            out.append((found.start(), KINDS.index(kind), found.end()))
    return [(start, end, KINDS[rank]) for start, rank, end in sorted(out)]


def plausible(kind: str, text: str) -> bool:
    """What a span that only the field found must have, by kind."""
    digits = re.sub("[^0-9]", "", text)
    if kind == "email":
        return re.search(r"@|\bat\b", text) is not None and re.search(r"\.|\bdot\b", text) is not None
    if kind == "ip":
        parts = re.findall("[0-9]+", text)
        return len(parts) == 4 and all(len(p) <= 3 and int(p) <= 255 for p in parts)
    if kind == "card":
        return 14 <= len(digits) <= 19 and passes_luhn(digits)
    if kind == "phone":
        return 10 <= len(digits) <= 15 and re.search("[ ().-]", text) is not None
    return "=" in text


def all_spans(base: list[tuple[int, int, str]], more: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """The pattern spans with those added spans that touch none of them."""
    starts, reach = [s[0] for s in base], [0, *itertools.accumulate((s[1] for s in base), max)]
    added = [s for s in more if reach[bisect.bisect_left(starts, s[1])] <= s[0]]
    return sorted([*base, *added], key=lambda s: (s[0], LABELS.index(s[2])))


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", examples: Sequence[str] = EXAMPLES) -> DataFrame:
    """Spans of personal data in every whole text.

    Returns the id, the number of pattern matches per kind, ``base`` (their spans)
    and ``spans`` (with those that the field adds), each an array of ``start``,
    ``end`` (code points) and ``kind``. A null text counts as empty; repeated rows
    give repeated rows.
    """
    field = docs.sparkSession.sparkContext.broadcast(ShapeField(examples))
    span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            base, spans = [], []
            for block in blocks(batch.column(1)):
                more = field.value.spans(block)
                for row in range(block.size):
                    fixed = pattern_spans(batch.column(1)[block.first + row].as_py() or "")
                    base.append(fixed)
                    spans.append(all_spans(fixed, more.get(row, [])))
            as_array = lambda rows: pa.array([[dict(zip(("start", "end", "kind"), s)) for s in row] for row in rows], pa.list_(span))
            yield pa.RecordBatch.from_arrays([batch.column(0), as_array(base), as_array(spans)], [id_column, "base", "spans"])

    spans = "array<struct<start:int,end:int,kind:string>>"
    schema = T.StructType([field_like(docs, id_column), *(T.StructField(c, T.DataType.fromDDL(spans)) for c in ("base", "spans"))])
    found = docs.select(id_column, "text").mapInArrow(find, schema)

    def number(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(id_column, *map(number, KINDS), "base", "spans")


def mask_personal_data(docs: DataFrame, examples: Sequence[str] = EXAMPLES) -> DataFrame:
    """The same rows with each span of personal data in ``text`` replaced by its kind, as in ``<email>``.

    Null texts stay null. Overlapping spans become one mark, that of the first.
    """
    field = docs.sparkSession.sparkContext.broadcast(ShapeField(examples))
    at = docs.columns.index("text")

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for block in blocks(batch.column(at)):
                more = field.value.spans(block)
                for row in range(block.size):
                    text = batch.column(at)[block.first + row].as_py()
                    spans = all_spans(pattern_spans(text), more.get(row, [])) if text else []
                    pieces, end = [], 0
                    for a, b, kind in spans:
                        if a >= end:
                            pieces += [text[end:a], f"<{kind}>"]
                        end = max(end, b)
                    texts.append("".join([*pieces, text[end:]]) if spans else text)
            yield batch.set_column(at, "text", pa.array(texts, pa.string()))

    return docs.mapInArrow(mask, docs.schema)


def _joined(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_spans(spark, source_dir: str) -> DataFrame:
    """Personal data found in each document: counts, a digest of the pattern spans, and all spans."""
    found = find_personal_data(read_table(spark, source_dir, "documents"))
    counts = [f"n_{kind}" for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(_joined("base"), 256).alias("base_sha256"), _joined("spans").alias("spans"))
