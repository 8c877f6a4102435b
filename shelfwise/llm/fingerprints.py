"""Digests of texts that stay alike when the texts do.

Triplets of nearby bytes are hashed into buckets.  A digest says in which quarter of all buckets,
by count, each bucket lies, and how long the text is.  Two digests differ by at most a fixed score.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from shelfwise.llm.tokens import map_texts
from shelfwise.llm.words import mix, utf8

BUCKETS = 256
#: Distances of the second and third byte of a triplet from its first.
TRIPLETS = ((1, 2), (1, 3), (2, 4))
#: Hash values of a byte in each place of a triplet.
PLACES = (mix(np.arange(1, 1 + 256 * 3 * len(TRIPLETS))) >> np.uint64(40)).astype(np.uint8).reshape(len(TRIPLETS), 3, 256)
#: The difference that two unrelated digests have on average; more counts as this.
BOUND = 416


def digests(texts: pa.Array) -> pa.Array:
    """A hexadecimal digest of each text (null: as the empty text)."""
    data, at = utf8(texts)
    count = np.zeros((len(at) - 1, BUCKETS), np.int64)
    for (second, third), place in zip(TRIPLETS, PLACES, strict=True):
        n = max(len(data) - third, 0)
        bucket = place[0][data[:n]] ^ place[1][data[second:second + n]] ^ place[2][data[third:third + n]]
        for k, (a, b) in enumerate(zip(at[:-1].tolist(), at[1:].tolist(), strict=True)):
            if b - a > third:
                count[k] += np.bincount(bucket[a:b - third], minlength=BUCKETS)
    order = np.sort(count, axis=1)
    quarter = sum((count > order[:, k * BUCKETS // 4 - 1, None]).astype(np.uint8) for k in (1, 2, 3))
    quarter = quarter.reshape(-1, BUCKETS // 4, 4)
    body = quarter[:, :, 0] | quarter[:, :, 1] << 2 | quarter[:, :, 2] << 4 | quarter[:, :, 3] << 6
    length = np.minimum(8 * np.log2(1 + np.diff(at)), 255).astype(np.uint8)
    return pa.array([row.tobytes().hex() for row in np.column_stack([length, body])], pa.string())


def likeness(left: pa.Array, right: pa.Array) -> np.ndarray:
    """1 for equal digests, down to 0; null if one is null."""
    known = np.array(left.is_valid()) & np.array(right.is_valid())
    empty = "0" * (BUCKETS // 2 + 2)
    a, b = (np.frombuffer(bytes.fromhex("".join(x.fill_null(empty).to_pylist())), np.uint8).reshape(len(x), -1) for x in (left, right))
    score = np.maximum(np.abs(a[:, 0].astype(int) - b[:, 0]) - 4, 0)
    for shift in (0, 2, 4, 6):
        apart = np.abs((a[:, 1:] >> shift & 3).astype(np.int8) - (b[:, 1:] >> shift & 3).astype(np.int8))
        score = score + apart.sum(1) + 3 * (apart == 3).sum(1)
    return np.where(known, 1 - np.minimum(score, BOUND) / BOUND, np.nan)


def add_fingerprints(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Replace each text column of ``columns`` by its fingerprint, under the name given for it."""
    for text, name in columns.items():
        docs = map_texts(docs, [c for c in docs.columns if c not in (text, name)], text, [T.StructField(name, T.StringType())], lambda texts: [digests(texts)])
    return docs


def add_likeness(pairs: DataFrame, columns: dict[str, Sequence[str]]) -> DataFrame:
    """Add, under each name, the likeness of two fingerprint columns (0 to 1; null if one is null)."""
    pairs = pairs.select(*(c for c in pairs.columns if c not in columns))
    schema = T.StructType([*pairs.schema.fields, *(T.StructField(c, T.DoubleType()) for c in columns)])

    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(likeness(batch[a], batch[b]), from_pandas=True) for a, b in columns.values())], schema.names)

    return pairs.mapInArrow(run, schema)
