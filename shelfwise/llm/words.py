"""Words, lines and word windows of many texts at once, as numpy arrays over their UTF-8 bytes.

A word is a run of bytes other than the ASCII white space (space, tab, line feed, vertical
tab, form feed, carriage return).  Equal words, lines or windows have equal 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a one-to-one function)."""
    x = x.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257))
PLACES = mix(np.arange(1001, 1065)) | np.uint64(1)
BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=4)
def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def blocks(batch: pa.RecordBatch, column: str, size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part has about ``size`` bytes of text, or one longer text."""
    ends = np.cumsum(np.array(pc.binary_length(batch[column]).fill_null(0), dtype=np.int64))
    start = 0
    while start < len(batch):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts in one array, and the offset of each text in it (null: empty)."""
    texts = pa.array(texts).cast(pa.large_binary()).fill_null(b"")
    at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[at[0]:at[-1]], at - at[0]


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each ``data[start:end]``, from differences of one running polynomial sum."""
    size = 1 << max(len(data), 1).bit_length()
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * _powers(size, BASE)[:len(data)], out=total[1:])
    back = _powers(size, pow(BASE, -1, 1 << 64))
    return mix((total[end] - total[start]) * back[np.minimum(start, size - 1)] + (end - start).astype(np.uint64))


class Words:
    """Words of a column of texts: byte ``start`` and ``end``, and the row (``doc``) of each."""

    def __init__(self, texts: pa.Array, lower: bool = False):
        self.data, self.at = utf8(texts)
        if lower:
            self.data = LOWER[self.data]
        inside = ~SPACE[self.data]
        edge = np.zeros(len(inside) + 1, bool)
        edge[self.at] = True
        before = np.r_[False, inside[:-1]] if len(inside) else inside
        self.start = np.flatnonzero(inside & (~before | edge[:-1]))
        after = np.r_[inside[1:], False] if len(inside) else inside
        self.end = np.flatnonzero(inside & (~after | edge[1:])) + 1
        self.doc = np.searchsorted(self.at, self.start, side="right") - 1
        self.count = np.bincount(self.doc, minlength=len(self.at) - 1)
        self.first = np.r_[0, np.cumsum(self.count)]

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.start, self.end)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``width`` words that lies in one text."""
        words = self.hashes()
        n = max(len(words) - width + 1, 0)
        total = np.zeros(n, np.uint64)
        for k in range(width):
            total += words[k:k + n] * PLACES[k]
        at = np.flatnonzero(self.doc[:n] == self.doc[width - 1:]) if n else np.zeros(0, np.int64)
        return at, mix(total[at])


def by_text(doc: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that puts equal (doc, value) pairs together, texts ascending; where each run starts."""
    order = np.argsort(value, kind="stable")
    kind = np.uint16 if not len(doc) or doc.max() < 65536 else np.int64
    order = order[np.argsort(doc[order].astype(kind), kind="stable")]
    d, v = doc[order], value[order]
    new = np.ones(len(order), bool)
    new[1:] = (d[1:] != d[:-1]) | (v[1:] != v[:-1])
    return order, np.flatnonzero(new)
