"""Vectorised fingerprints of the words and shingles of an Arrow text column.

A word is a run of bytes other than space and tab to carriage return; A-Z count as
a-z. Fingerprints are 64 bits wide and depend on a word's bytes alone, so every task
of every run gives the same text the same fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20
BLOCK = 1 << 17
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

_random = np.random.default_rng(20240229)
BYTE_CODES = _random.integers(1, 2**64, 256, dtype=np.uint64)
BYTE_CODES[ord("A"):ord("Z") + 1] = BYTE_CODES[ord("a"):ord("z") + 1]
WORD_KINDS = np.full(256, 3, np.uint8)
WORD_KINDS[[9, 10, 11, 12, 13, 32]] = 0


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers; a bijection, so nothing collides here."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``most`` bytes of text, or one long text."""
    lengths = pa.compute.fill_null(pa.compute.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(lengths, dtype=np.int64) // most
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def locate(texts: pa.Array, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Find words: the bytes of all texts, the words' starts and ends in them, and bounds by text.

    ``kinds`` gives each byte's kind. Blanks have kind 0, and a word also ends between kinds 1 and 2.
    """
    texts = pa.concat_arrays([pa.compute.fill_null(texts, "").cast(pa.large_string())])
    edges = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    if edges[-1] == edges[0]:
        none = np.zeros(0, np.int64)
        return np.zeros(0, np.uint8), none, none, np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[edges[0]:edges[-1]]
    edges = edges - edges[0]
    kind = kinds[data]
    border = np.ones(len(data) + 1, bool)
    border[1:-1] = (kind[1:] == 0) | (kind[:-1] == 0) | (kind[1:] ^ kind[:-1] == 3) & (kind[1:] < 3) & (kind[:-1] < 3)
    border[edges] = True
    inside = kind > 0
    starts, ends = np.flatnonzero(border[:-1] & inside), np.flatnonzero(border[1:] & inside) + 1
    return data, starts, ends, np.searchsorted(starts, edges)


def fingerprint(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Fingerprints of parts of ``data`` that follow each other without overlap."""
    out = np.empty(len(starts), np.uint64)
    power, inverse = powers(BASE, BLOCK + 1), powers(INVERSE, BLOCK + 1)
    at = 0
    while at < len(starts):
        low = starts[at]
        if ends[at] - low > BLOCK:
            word = data[low:ends[at]].tobytes().lower()
            out[at] = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
            at += 1
            continue
        to = int(np.searchsorted(ends, low + BLOCK, "right"))
        codes = BYTE_CODES[data[low:ends[to - 1]]]
        sums = np.concatenate([[np.uint64(0)], np.cumsum(codes * power[:len(codes)], dtype=np.uint64)])
        s, e = starts[at:to] - low, ends[at:to] - low
        out[at:to] = (sums[e] - sums[s]) * inverse[s]
        at = to
    return mix(out)


def word_fingerprints(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all words in order, and bounds: text i has words bounds[i]:bounds[i + 1]."""
    data, starts, ends, bounds = locate(texts, WORD_KINDS)
    return fingerprint(data, starts, ends), bounds


def shingle_fingerprints(words: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of each run of ``width`` words; a shorter text is one shingle, an empty one has none."""
    counts = np.diff(bounds)
    left = np.repeat(bounds[1:], counts) - np.arange(len(words))
    total = np.zeros(len(words), np.uint64)
    for k, factor in enumerate(powers(BASE, width + 1)[1:]):
        part = words[k:] * factor
        total[:len(part)] += np.where(left[:len(part)] > k, part, np.uint64(0))
    keep = left >= width
    keep[bounds[:-1][counts > 0]] = True
    return mix(total[keep]), np.concatenate([[0], np.cumsum(keep)])[bounds]


def distinct_per_text(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values of each text, and their bounds."""
    parts = [np.unique(values[a:b]) for a, b in zip(bounds, bounds[1:])]
    return np.concatenate(parts or [values[:0]]), np.cumsum([0, *map(len, parts)])
