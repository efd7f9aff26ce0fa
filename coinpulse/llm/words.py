"""Words, lines and hashes of whole texts, found on their UTF-8 bytes a block at a time.

Python operators get texts as Arrow arrays. ``blocks`` cuts such an array into
runs of whole texts of about a megabyte, so that numpy works on cache-sized
arrays however many rows a batch has. A word is a run of characters other than
the ASCII white space ``\\x20\\x09-\\x0D``; null texts count as empty.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


@functools.lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse."""
    def series(base):
        out = np.full(n, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return series(_BASE), series(_BASE_INVERSE)


class Block:
    """Whole texts standing next to each other in one byte array.

    ``first`` is the batch row of the first text and ``offsets`` their bounds in
    ``data``. ``starts``, ``ends`` and ``rows`` describe the words in order: byte
    bounds and the text (counted from 0 in this block) that holds them.
    """

    def __init__(self, first: int, data: np.ndarray, offsets: np.ndarray):
        self.first, self.data, self.offsets = first, data, offsets
        self.size = len(offsets) - 1
        word = ~SPACE[data]
        edges = offsets[(offsets < len(data))]
        begins, closes = word.copy(), word.copy()
        begins[1:] &= ~word[:-1]
        closes[:-1] &= ~word[1:]
        begins[edges] = word[edges]
        inner = edges[edges > 0]
        closes[inner - 1] = word[inner - 1]
        self.starts = np.flatnonzero(begins)
        self.ends = np.flatnonzero(closes) + 1
        self.rows = np.searchsorted(offsets, self.starts, side="right") - 1

    @functools.cached_property
    def word_counts(self) -> np.ndarray:
        return np.bincount(self.rows, minlength=self.size)

    @functools.cached_property
    def _prefix(self) -> np.ndarray:
        n = len(self.data)
        powers, _ = _powers(max(2 * BLOCK_BYTES, 1 << n.bit_length()))
        out = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[self.data] * powers[:n], out=out[1:])
        return out

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each byte range; equal bytes give equal hashes wherever they stand."""
        _, inverse = _powers(max(2 * BLOCK_BYTES, 1 << len(self.data).bit_length()))
        return mix((self._prefix[ends] - self._prefix[starts]) * inverse[starts])

    @functools.cached_property
    def word_hashes(self) -> np.ndarray:
        return self.hashes(self.starts, self.ends)

    def shingles(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Text row and hash of every run of n words; a shorter text is one run of all its words."""
        words, rows, counts = self.word_hashes, self.rows, self.word_counts
        factors = mix(np.arange(101, 101 + n, dtype=np.uint64)) | np.uint64(1)
        total = max(0, len(words) - n + 1)
        runs = np.zeros(total, np.uint64)
        for k in range(n):
            runs += words[k : k + total] * factors[k]
        whole = rows[:total] == rows[n - 1 :][:total]
        short = np.flatnonzero((counts > 0) & (counts < n))
        heads = np.searchsorted(rows, short)
        extra = np.zeros(len(short), np.uint64)
        for k in range(n - 1):
            has = counts[short] > k
            extra[has] += words[heads[has] + k] * factors[k]
        return np.concatenate([rows[:total][whole], short]), mix(np.concatenate([runs[whole], extra]))


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut an Arrow string array into blocks of whole texts of about ``size`` bytes."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, bounds, data = texts.buffers()
    offsets = np.frombuffer(bounds, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
        yield Block(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def run_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of the n words from each word on, built from runs of half the length; the last n - 1 words begin none."""
    k, runs = 1, words
    while 2 * k <= n:
        runs, k = paired(runs[: max(0, len(runs) - k)], runs[k:]), 2 * k
    return paired(runs[: max(0, len(runs) - n + k)], runs[n - k :]) if k < n else runs


def paired(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A hash of two runs that stand next to each other or overlap."""
    return mix(left * np.uint64(_BASE) + right)


def strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The byte ranges of ``data`` as an Arrow string array."""
    offsets = np.zeros(len(starts) + 1, np.int32)
    np.cumsum(ends - starts, out=offsets[1:])
    places = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[places]))


def joined_words(block: Block, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space; ``kept`` has a flag for each word."""
    starts, ends, rows = block.starts[kept], block.ends[kept], block.rows[kept]
    followed = np.zeros(len(rows), bool)
    followed[:-1] = rows[1:] == rows[:-1]
    data = block.data.copy()
    data[ends[followed]] = 0x20
    edges = np.zeros(len(data) + 1, np.int8)
    edges[starts] += 1
    edges[ends + followed] -= 1
    lengths = np.bincount(rows, weights=ends + followed - starts, minlength=block.size)
    offsets = np.append(0, np.cumsum(lengths)).astype(np.int32)
    taken = data[np.cumsum(edges[:-1], dtype=np.int8).view(bool)]
    return pa.StringArray.from_buffers(block.size, pa.py_buffer(offsets), pa.py_buffer(taken))
