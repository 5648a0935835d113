"""Word shingles of whole texts as 64-bit hashes, computed with numpy over
the bytes of many texts at once.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; A-Z count as a-z. A shingle is `width` words in a
row; a text with fewer words has one shingle, its whole word sequence. Two
different shingles share a hash with probability 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

U64 = np.uint64
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
BASE = 0x9E3779B97F4A7C15 | 1
BASE_INVERSE = pow(BASE, -1, 1 << 64)
CHUNK_BYTES = 1 << 20

_powers = {BASE: np.ones(1, U64), BASE_INVERSE: np.ones(1, U64)}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    have = _powers[base]
    if len(have) < n:
        full = np.full(max(n, CHUNK_BYTES + 1), base, U64)
        full[0] = 1
        have = np.cumprod(full, dtype=U64)
        if n <= 8 * CHUNK_BYTES:
            _powers[base] = have
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser: spreads every input bit over the result."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def text_chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about CHUNK_BYTES each (one longer text is a
    run of its own): first row, bytes, and the rows' byte offsets. Nulls are
    empty texts."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8) if texts.buffers()[2] else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, side="right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def find_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the words of a run of texts start and end (the last byte), and
    each text's first word (one more entry than texts)."""
    inside = ~SPACE[data]
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    after = np.zeros(len(data), bool)
    after[:-1] = inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    before[edges] = False
    after[edges - 1] = False
    starts = np.flatnonzero(inside & ~before)
    return starts, np.flatnonzero(inside & ~after), np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of words, A-Z in lower case."""
    data = LOWER[data]
    sums = np.zeros(len(data) + 1, U64)
    np.cumsum((data.astype(U64) + U64(1)) * powers(BASE, len(data)), out=sums[1:])
    return mix((sums[ends + 1] - sums[starts]) * powers(BASE_INVERSE, len(data) + 1)[starts])


def shingle_rows(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text its shingles in text order, repeats included."""
    scale = [U64(pow(BASE, i + 1, 1 << 64)) for i in range(width)]
    for _, data, offsets in text_chunks(texts):
        starts, ends, first = find_words(data, offsets)
        words = word_hashes(data, starts, ends)
        rolled = np.zeros(max(len(words) - width + 1, 0), U64)
        for i in range(width):
            rolled += words[i : i + len(rolled)] * scale[i]
        rolled = mix(rolled)
        for a, b in zip(first[:-1], first[1:], strict=True):
            if b - a >= width:
                yield rolled[a : b - width + 1]
            elif b > a:
                whole = sum((int(w) * int(s) for w, s in zip(words[a:b], scale, strict=False)), int(b - a))
                yield mix(np.array([whole % (1 << 64)], U64))
            else:
                yield np.zeros(0, U64)


def distinct(shingles: np.ndarray) -> np.ndarray:
    """Sorted without repeats."""
    s = np.sort(shingles)
    return s[np.concatenate(([True], s[1:] != s[:-1]))] if len(s) else s
