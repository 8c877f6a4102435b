"""Token ids of a corpus as compact files, in order of document id.

Ids are stored in canonical Huffman codes of limited length, built from their counts in the
whole corpus.  A file holds independent blocks of whole documents.  A block has the bit at
which every 256th id begins, so that a reader decodes those runs side by side with one table.

Folder: ``codes/`` (id, bits of its code) and ``blocks/``, one row per block:
``start`` (ids before it in the corpus), ``doc_ids``, ``sizes`` (ids of each document),
``bits`` and ``marks`` (bit offsets).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.tokens import WordPieces, binary, encoder, tokenizer_file
from shelfwise.llm.words import blocks
from shelfwise.sources.workspace import new_run_folder

MOST_BITS, RUN, BLOCK_IDS = 20, 256, 1 << 18
#: Text encoded at once: the more there is, the more of its words are repeats.
ENCODED_BYTES = 6 << 20


def code_lengths(counts: np.ndarray, most: int = MOST_BITS) -> np.ndarray:
    """Bits of the best prefix code with codes of at most ``most`` bits (0: the symbol doesn't occur).

    Packages of the coins of one size are merged into the next size; the cheapest 2n - 2 win.
    """
    used = np.flatnonzero(counts)
    out = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        out[used] = 1
        return out
    order = used[np.argsort(counts[used], kind="stable")]
    weight = counts[order].astype(np.float64)
    levels, packages = [], np.zeros(0)
    for _ in range(most):
        all_ = np.r_[weight, packages]
        rank = np.argsort(all_, kind="stable")
        levels.append(rank < len(weight))
        joined = all_[rank]
        packages = joined[:len(joined) // 2 * 2].reshape(-1, 2).sum(1)
    take = 2 * len(order) - 2
    for single in reversed(levels):  # of the first ``take`` coins, those that are single symbols count once
        symbols = int(single[:take].sum())
        out[order[:symbols]] += 1
        take = 2 * (take - symbols)
    return out


def canonical(bits: np.ndarray) -> np.ndarray:
    """The code of each symbol: ascending by length, then by symbol."""
    order = np.lexsort((np.arange(len(bits)), bits))
    order = order[bits[order] > 0]
    size = bits[order].astype(np.int64)
    step = np.left_shift(np.int64(1), MOST_BITS - size)
    code = np.zeros(len(bits), np.uint64)
    code[order] = (np.r_[0, np.cumsum(step)[:-1]] >> (MOST_BITS - size)).astype(np.uint64)
    return code


def pack_bits(ids: np.ndarray, code: np.ndarray, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The codes of the ids one after another in 32-bit words, and the bit at which each run of ids begins."""
    size = bits[ids].astype(np.int64)
    end = np.cumsum(size)
    begin = end - size
    word, n = begin >> 5, (int(end[-1]) if len(end) else 0) // 32 + 2
    value = code[ids] << (64 - size - (begin & 31)).astype(np.uint64)
    high = np.bincount(word, (value >> np.uint64(32)).astype(np.float64), n)
    low = np.bincount(word + 1, (value & np.uint64(0xFFFFFFFF)).astype(np.float64), n)
    return (high + low).astype(np.uint32), begin[::RUN]


class Decoder:
    """Finds the next code by its first MOST_BITS bits: ``entry`` holds the id and, in the last 5 bits, the size of its code."""

    def __init__(self, bits: np.ndarray):
        order = np.lexsort((np.arange(len(bits)), bits))
        order = order[bits[order] > 0]
        step = np.left_shift(np.int64(1), MOST_BITS - bits[order].astype(np.int64))
        self.entry = np.zeros(1 << MOST_BITS, np.uint32)
        self.entry[:step.sum()] = np.repeat((order << 5 | bits[order]).astype(np.uint32), step)

    def unpack(self, words: np.ndarray, marks: np.ndarray, n: int) -> np.ndarray:
        """The n ids of a block."""
        wide = words.astype(np.uint64)
        wide[:-1] = wide[:-1] << np.uint64(32) | wide[1:]
        at, out = marks.astype(np.int64), np.zeros((RUN, len(marks)), np.uint32)
        last = len(wide) - 2
        for k in range(RUN):  # beyond the end of the last run, what is read is cut off below
            window = wide.take(np.minimum(at >> 5, last)) << (at & 31).view(np.uint64) >> np.uint64(64 - MOST_BITS)
            out[k] = self.entry.take(window.view(np.int64))
            at += out[k] & np.uint32(31)
        return (out >> np.uint32(5)).T.ravel()[:n]


BLOCK = "start long, doc_ids array<long>, sizes array<long>, bits binary, marks array<long>"


def _shard(docs: DataFrame, id: str, text: str, definition: bytes, end_id: int, folder: str) -> DataFrame:
    """Encode the documents, sorted, into rows of whole documents; ``shard`` and ``before`` place a row in the corpus."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (docs.select(F.col(id).cast("long").alias("doc_id"), F.col(text).alias("text"))
               .repartitionByRange(n, "doc_id").sortWithinPartitions("doc_id", "text")
               .withColumn("shard", F.spark_partition_id()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = 0
        for batch in batches:
            for part in blocks(batch, "text", ENCODED_BYTES):
                ids, at = encoder(WordPieces, shared.value).encode(part["text"])
                ids = np.insert(ids, at[1:], end_id).astype(np.uint32)
                at = at + np.arange(len(at))
                first = 0
                while first < len(part):
                    last = max(first + 1, int(np.searchsorted(at, at[first] + BLOCK_IDS, side="right")) - 1)
                    span = ids[at[first]:at[last]]
                    yield pa.RecordBatch.from_pydict({
                        "shard": pa.array([part["shard"][0].as_py()], pa.int32()), "before": pa.array([before], pa.int64()),
                        "doc_ids": pa.array([part["doc_id"].slice(first, last - first).to_pylist()], pa.list_(pa.int64())),
                        "sizes": pa.array([np.diff(at[first:last + 1])], pa.list_(pa.int64())),
                        "ids": pa.array([span.astype(np.uint16 if end_id < 65536 > int(span.max()) else np.uint32).tobytes()], pa.binary())})
                    before, first = before + len(span), last

    rows = ordered.mapInArrow(run, "shard int, before long, doc_ids array<long>, sizes array<long>, ids binary")
    rows.write.option("compression", "zstd").parquet(f"{folder}/staged")
    return docs.sparkSession.read.parquet(f"{folder}/staged")


def _ids(data: bytes, n: int) -> np.ndarray:
    return np.frombuffer(data, np.uint16 if len(data) == 2 * n else np.uint32)


def write_tokens(docs: DataFrame, folder: str, definition: bytes, end_id: int = 1, id: str = "doc_id", text: str = "text") -> None:
    """Write the token ids of all documents to ``folder``, which must not exist.

    ``end_id`` follows each document; a null or empty text has no other.  Documents with a null id
    come first, repeated ids stay.  The files below ``blocks``, by name, hold the documents in that
    order; an empty table has none.
    """
    spark = docs.sparkSession
    staged = _shard(docs, id, text, definition, end_id, folder)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids, sizes in zip(batch["ids"], batch["sizes"], strict=True):
                more = np.bincount(_ids(ids.as_py(), sum(sizes.as_py())))
                if len(more) > len(total):
                    total, more = more, total
                total[:len(more)] += more
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    # At most one row per id of the vocabulary reaches the driver.
    counted = staged.select("ids", "sizes").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(counted["id"].max()) + 1 if len(counted) else 1, np.int64)
    counts[counted["id"].to_numpy(np.int64)] = counted["n"].to_numpy(np.int64)
    bits = code_lengths(counts)
    code = canonical(bits)
    spark.createDataFrame(counted.assign(bits=bits[counted["id"].to_numpy(np.int64)].astype(int)),
                          "id long, n long, bits int").write.parquet(f"{folder}/codes")

    sizes = staged.groupBy("shard").agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    # One row per shard.
    offsets = sizes.select("shard", F.coalesce(F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)),
                                               F.lit(0)).alias("offset"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                ids = _ids(batch["ids"][row].as_py(), sum(batch["sizes"][row].as_py()))
                words, marks = pack_bits(ids, code, bits)
                yield pa.RecordBatch.from_arrays(
                    [*(batch[c].slice(row, 1) for c in ("shard", "start", "doc_ids", "sizes")),
                     pa.array([words.tobytes()], pa.binary()), pa.array([marks], pa.list_(pa.int64()))],
                    ["shard", "start", "doc_ids", "sizes", "bits", "marks"])

    (staged.join(F.broadcast(offsets), "shard").select("shard", (F.col("before") + F.col("offset")).alias("start"), "doc_ids", "sizes", "ids")
     .mapInArrow(write, f"shard int, {BLOCK}").withColumn("part", F.format_string("%010d", "shard")).drop("shard")
     .sortWithinPartitions("part", "start").write.option("compression", "none").partitionBy("part").parquet(f"{folder}/blocks"))


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document of ``write_tokens``: doc_id, start (ids of all documents before it), n_tokens and ids.

    ``ids`` are packed little-endian unsigned 32-bit integers.
    """
    codes = spark.read.parquet(f"{folder}/codes").toPandas()  # one row per id of the vocabulary
    bits = np.zeros(int(codes["id"].max()) + 1 if len(codes) else 1, np.uint8)
    bits[codes["id"].to_numpy(np.int64)] = codes["bits"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(bits)
        for batch in batches:
            for row in range(len(batch)):
                at = np.r_[0, np.cumsum(batch["sizes"][row].as_py())]
                ids = decoder.unpack(np.frombuffer(batch["bits"][row].as_py(), np.uint32), np.array(batch["marks"][row].as_py()), at[-1])
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_ids"][row].values, pa.array(at[:-1] + batch["start"][row].as_py()), pa.array(np.diff(at)), binary(ids, at)],
                    ["doc_id", "start", "n_tokens", "ids"])

    return (spark.read.schema(BLOCK).parquet(f"{folder}/blocks").select("start", "doc_ids", "sizes", "bits", "marks")
            .mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary"))


def token_file_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write every document's token ids as files and describe each document from what the files give back."""
    folder = new_run_folder(spark, "token_files")
    with open(tokenizer_file("word_bpe_49k.json"), "rb") as file:
        write_tokens(spark.read.parquet(f"{root}/documents.parquet"), folder, file.read())
    return read_tokens(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
