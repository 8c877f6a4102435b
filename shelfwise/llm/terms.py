"""Terms of many texts at once, and sets of short texts handed out in blocks.

A term is a run of ASCII letters, digits (if wanted) and characters beyond ASCII; only A-Z are lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.words import LOWER, utf8

_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True
_LETTERS_AND_DIGITS = _LETTERS.copy()
_LETTERS_AND_DIGITS[ord("0"):ord("9") + 1] = True

#: Text that one block of items may hold: what a worker keeps in memory of them stays within some 100 MB.
ITEM_BYTES = 4 << 20


class Terms:
    """The terms of a column of texts (null: none).

    ``values`` holds them one after another, ``doc`` the row of each, ``count`` how many each
    text has and ``first`` where those of each text begin.
    """

    def __init__(self, texts: pa.Array, digits: bool = True):
        data, at = utf8(texts)
        data = LOWER[data]
        inside = (_LETTERS_AND_DIGITS if digits else _LETTERS)[data]
        starts = inside.copy()
        starts[1:] &= ~inside[:-1]
        edges = at[:-1][np.diff(at) > 0]
        starts[edges] = inside[edges]
        start = np.flatnonzero(starts)
        kept = data[inside]
        begin = np.r_[np.cumsum(inside)[start] - 1, len(kept)].astype(np.int64)
        self.values = pa.Array.from_buffers(pa.large_binary(), len(start), [None, pa.py_buffer(begin), pa.py_buffer(kept)])
        self.first = np.searchsorted(start, at)
        self.count = np.diff(self.first)
        self.doc = np.repeat(np.arange(len(at) - 1), self.count)


def item_blocks(items: DataFrame, id: str, text: str) -> Iterator[list[tuple]]:
    """(id, text) of all items, in lists of at most ITEM_BYTES of text, or one longer text; at least one list."""
    block, size = [], 0
    for row in items.select(F.col(id).alias("id"), F.col(text).alias("text")).toLocalIterator():
        more = len((row["text"] or "").encode())
        if block and size + more > ITEM_BYTES:
            yield block
            block, size = [], 0
        block.append((row["id"], row["text"]))
        size += more
    yield block
