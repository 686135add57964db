"""Hashes of word shingles for many texts at once, on Arrow buffers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortflow.llm.memory import worker_memory

BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2 ** 64
INVERSE = np.uint64(pow(int(BASE), -1, 2**64))
WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers, so that every bit of the result depends on every bit given."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _table(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, BASE), np.full(size, INVERSE)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``size`` powers of the base, and of its inverse."""
    tables = worker_memory(("powers",), lambda: [_table(1 << 20)])
    if len(tables[0][0]) < size:
        tables[0] = _table(1 << size.bit_length())
    return tables[0]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Document number and hash of every word of the lower-cased texts, in order."""
    texts = pc.utf8_lower(texts.cast(pa.large_string()))
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if ends[-1] == ends[0]:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[ends[0]:ends[-1]]
    ends = ends - ends[0]
    inside = ~WHITE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    docs_start = ends[:-1][ends[:-1] < len(data)]
    first[docs_start] = inside[docs_start]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    before = docs_start[docs_start > 0] - 1
    last[before] = inside[before]
    starts, stops = np.flatnonzero(first), np.flatnonzero(last) + 1
    up, down = powers(len(data))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)])))
    return np.searchsorted(ends, starts, "right") - 1, mix((sums[stops] - sums[starts]) * down[starts])


def shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document number, hash and count of each distinct shingle of ``size`` words, sorted by both.

    A text of fewer words has one shingle made of all of them, and one without words has none.
    """
    doc, word = word_hashes(texts)
    counts = np.bincount(doc, minlength=len(texts))
    ends = np.cumsum(counts)
    total = np.zeros(max(0, len(word) - size + 1), np.uint64)
    for k in range(size):
        total = total * BASE + word[k:k + len(total)]
    whole = doc[:len(total)] == doc[size - 1:] if len(total) else np.zeros(0, bool)
    numbers, hashes = [doc[:len(total)][whole]], [mix(total[whole])]
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        value = np.array([counts[i]], np.uint64)
        for w in word[ends[i] - counts[i]:ends[i]]:
            value = value * BASE + w
        numbers.append(np.array([i]))
        hashes.append(mix(value))
    number, value = np.concatenate(numbers), np.concatenate(hashes)
    order = np.lexsort((value, number))
    number, value = number[order], value[order]
    new = np.ones(len(value), bool)
    new[1:] = (number[1:] != number[:-1]) | (value[1:] != value[:-1])
    at = np.flatnonzero(new)
    return number[at], value[at], np.diff(np.append(at, len(value)))
