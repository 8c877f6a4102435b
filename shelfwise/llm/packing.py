"""Packs documents into training sequences of one length, as a cutting-stock problem.

Pieces are counted by length class.  A linear program picks patterns (how many pieces of
each class share a sequence); a knapsack by dynamic programming prices new patterns until
none lowers the number of sequences.  The rounded patterns offer numbered places in each
class, and the pieces, numbered within their class, take them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.llm.tokens import WordPieces, binary, tokenizer_file
from shelfwise.llm.words import blocks
from shelfwise.sources.workspace import as_table, new_run_folder

SEQUENCE, CLASS = 2048, 16


def token_pieces(docs: DataFrame, definition: bytes, end_id: int = 1, longest: int = SEQUENCE,
                 id: str = "doc_id", text: str = "text") -> DataFrame:
    """The ids of each document and ``end_id``, cut into pieces of at most ``longest``.

    Returns doc_id, start (the document's ids before the piece), doc_tokens and ids (packed
    little-endian unsigned 32-bit integers).  A null or empty text is the end id alone; rows
    with null or repeated ids are documents of their own.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordPieces(shared.value)  # with its cache, gone when the task ends
        for batch in batches:
            for part in blocks(batch, "text"):
                ids, at = encoder.encode(part["text"])
                ids = np.insert(ids, at[1:], end_id).astype(np.uint32)
                at = at + np.arange(len(at))
                size = np.diff(at)
                count = -(-size // longest)
                doc = np.repeat(np.arange(len(size)), count)
                start = (np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)) * longest
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].take(pa.array(doc)), pa.array(start), pa.array(size[doc]), binary(ids, np.r_[at[doc] + start, len(ids)])],
                    ["doc_id", "start", "doc_tokens", "ids"])

    source = docs.select(F.col(id).alias("doc_id"), F.col(text).alias("text"))
    return source.mapInArrow(run, T.StructType([source.schema[0], T.StructField("start", T.LongType()),
                                                T.StructField("doc_tokens", T.LongType()), T.StructField("ids", T.BinaryType())]))


def _best_pattern(worth: np.ndarray, sizes: np.ndarray, room: int) -> np.ndarray:
    """The most valuable pieces that fit into ``room``, as a count for each size."""
    value, last = np.zeros(room + 1), np.full(room + 1, -1)
    for space in range(1, room + 1):
        fits = sizes <= space
        gain = np.where(fits, value[np.where(fits, space - sizes, 0)] + worth, -1.0)
        k = int(np.argmax(gain))
        value[space], last[space] = (gain[k], k) if gain[k] > value[space - 1] else (value[space - 1], -1)
    pattern, space = np.zeros(len(sizes), np.int64), room
    while space > 0:
        if last[space] < 0:
            space -= 1
        else:
            pattern[last[space]] += 1
            space -= int(sizes[last[space]])
    return pattern


def cutting_patterns(sizes: np.ndarray, counts: np.ndarray, room: int) -> list[tuple[int, np.ndarray]]:
    """(how often, pieces of each size) of patterns that hold exactly the given pieces."""
    basis = np.diag(room // sizes).astype(float)
    inverse = np.diag(1 / np.diag(basis))
    wanted = counts + np.linspace(1e-4, 2e-4, len(sizes))  # no two patterns run out at once, so no step is in vain
    for _ in range(10 * len(sizes)):  # the linear program may stop early: what follows completes any set of patterns
        worth = inverse.sum(0)
        pattern = _best_pattern(worth, sizes, room)
        if pattern @ worth <= 1 + 1e-6:
            break
        enters, level = inverse @ pattern, np.maximum(inverse @ wanted, 0)
        leaves = int(np.argmin(np.where(enters > 1e-9, level / np.maximum(enters, 1e-9), np.inf)))
        basis[:, leaves] = pattern
        row = inverse[leaves] / enters[leaves]
        inverse -= np.outer(enters, row)
        inverse[leaves] = row
    often = np.floor(np.maximum(inverse @ counts, 0) + 1e-6).astype(np.int64)
    out, left = [], counts.astype(np.int64).copy()
    for k in np.argsort(-often, kind="stable"):
        pattern = basis[:, k].round().astype(np.int64)
        fits = min([int(often[k]), *(int(x) for x in left[pattern > 0] // pattern[pattern > 0])])
        if fits > 0:
            out.append((fits, pattern))
            left -= fits * pattern
    while left.any():  # what rounding left over: the largest pieces that fit, again and again
        pattern, space = np.zeros(len(sizes), np.int64), room
        for k in np.argsort(-sizes, kind="stable"):
            pattern[k] = min(left[k], space // sizes[k])
            space -= pattern[k] * sizes[k]
        fits = int((left[pattern > 0] // pattern[pattern > 0]).min())
        out.append((fits, pattern))
        left -= fits * pattern
    return out


def pack(pieces: DataFrame, length: str = "length", room: int = SEQUENCE) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` so that each sequence holds at most ``room`` and no gaps.

    Lengths must lie between 1 and ``room``.  The pieces are written once, so their columns
    should be few.  An empty table stays empty.  New columns replace columns of the same name.
    """
    pieces = pieces.drop("sequence_id", "offset")
    spark = pieces.sparkSession
    folder = new_run_folder(spark, "packing")

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The class of each piece, and how many of its class came before it in this task."""
        seen, task = np.zeros(-(-room // CLASS) + 1, np.int64), TaskContext.get().partitionId()
        for batch in batches:
            kind = -(-batch[length].to_numpy(zero_copy_only=False).astype(np.int64) // CLASS)
            order = np.argsort(kind, kind="stable")
            count = np.bincount(kind, minlength=len(seen))
            place = np.empty(len(kind), np.int64)
            place[order] = np.arange(len(kind)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(seen, count)
            seen += count
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(kind), task)), pa.array(kind), pa.array(place)], schema.names)

    schema = T.StructType([*pieces.schema.fields, *(T.StructField(c, T.LongType()) for c in ("__task", "__kind", "__place"))])
    pieces.mapInArrow(number, schema).write.parquet(folder)
    numbered = spark.read.schema(schema).parquet(folder)
    counts = numbered.groupBy("__task", "__kind").agg(F.count(F.lit(1)).alias("n"))
    total = counts.groupBy("__kind").agg(F.sum("n").alias("n")).orderBy("__kind").toPandas()  # one row per length class
    sizes, places, base = total["__kind"].to_numpy(np.int64), [], 0
    for often, pattern in cutting_patterns(sizes, total["n"].to_numpy(np.int64), room // CLASS) if len(total) else []:
        places += [(int(sizes[k]), int(pattern[k]) * often, often, base) for k in np.flatnonzero(pattern)]
        base += often
    table, begun = [], dict.fromkeys(sizes.tolist(), 0)
    for kind, offered, often, first in places:
        table.append((kind, begun[kind], begun[kind] + offered, often, first))
        begun[kind] += offered
    # A few hundred patterns of at most 128 classes.
    offers = spark.createDataFrame(table, "__kind long, __from long, __to long, __often long, __first long")
    tasks = Window.partitionBy("__kind").orderBy("__task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("__task", "__kind", F.coalesce(F.sum("n").over(tasks), F.lit(0)).alias("__before"))
    placed = (numbered.join(before, ["__task", "__kind"]).withColumn("__place", F.col("__place") + F.col("__before"))
              .join(F.broadcast(offers), "__kind").where("__place >= __from and __place < __to")
              .withColumn("sequence_id", F.expr("__first + (__place - __from) % __often")))
    inside = Window.partitionBy("sequence_id").orderBy(F.desc("__kind"), "__place").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select(*pieces.columns, "sequence_id", F.coalesce(F.sum(length).over(inside), F.lit(0)).cast("long").alias("offset"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Every document's token ids as pieces of sequences of 2048: where each piece goes, and a checksum of its ids."""
    with open(tokenizer_file("word_bpe_49k.json"), "rb") as file:
        pieces = token_pieces(docs, file.read())
    # Written before they are numbered, so that a task needs one Python worker at a time.
    return pack(as_table(pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                                       F.crc32("ids").alias("ids_crc32"), "doc_tokens"), "pieces"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """``pack_documents`` over the documents table."""
    return pack_documents(spark.read.parquet(f"{root}/documents.parquet"))
