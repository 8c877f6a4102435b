"""Groups of documents whose sets of five-word shingles have a Jaccard similarity of 0.75 or more.

The range of shingle hashes is cut into fragments, and both steps that need whole sets count
inside a fragment and sum per document or per pair of documents:

1. Shingles that no other document has.  A linked document shares at least three quarters of
   its set, so documents with more unshared shingles than that drop out; most do.
2. The overlap of each candidate pair.

In between, shingles are ordered from rare to common.  Linked sets share one of the first of
each (their prefix).  In every group of sets with a prefix shingle in common, all are first
compared with one pivot; then only pairs that this hasn't already connected.  So a group of n
near copies costs about n comparisons, and no link between two groups is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.words import PLACES, Words, blocks, by_text, mix
from shelfwise.sources.workspace import new_run_folder

WIDTH = 5
#: Fragments in which the overlap of a pair is counted.
OVERLAP_FRAGMENTS = 4
SHARED = 0xFFFFFFFF
#: 64-bit words of the filter that picks texts before they are shuffled; it is broadcast, so its size is bounded.
FILTER_WORDS = 1 << 20
DOCUMENT = np.dtype([("doc_id", np.int64), ("known", np.int64), ("n", np.int64), ("key", np.uint64, 2)])


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, ascending, and where those of each text begin.

    A-Z count as lower case.  A text of fewer than five words has them all as one shingle, one
    without words (or null) has none.
    """
    words = Words(texts, lower=True)
    at, value = words.windows(WIDTH)
    doc = words.doc[at]
    short = np.flatnonzero((words.count > 0) & (words.count < WIDTH))
    if len(short):
        each = words.hashes()
        total = [np.sum(each[words.first[k]:words.first[k + 1]] * PLACES[:words.count[k]]) ^ np.uint64(words.count[k]) for k in short]
        doc, value = np.r_[doc, short], np.r_[value, mix(np.array(total, np.uint64))]
    order, new = by_text(doc, value)
    kept = order[new]
    return value[kept], np.r_[0, np.cumsum(np.bincount(doc[kept], minlength=len(words.count)))]


def set_keys(value: np.ndarray, at: np.ndarray) -> np.ndarray:
    """128 bits that equal sets share."""
    total = [np.r_[np.uint64(0), np.cumsum(mix(value ^ np.uint64(salt)), dtype=np.uint64)] for salt in (0, 0x5BF03635)]
    return np.column_stack([t[at[1:]] - t[at[:-1]] for t in total])


def _fragment(value: np.ndarray, count: int) -> np.ndarray:
    return ((value >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)).astype(np.int64)


def describe(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Of each document: doc_id, n (shingles), key (of its set) and alone (shingles that no other document has)."""
    fragments = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = 0
        for batch in batches:
            for block in blocks(batch, "text"):
                value, at = shingle_sets(block["text"])
                table = np.zeros(len(block), DOCUMENT)
                table["doc_id"], table["known"] = block["doc_id"].fill_null(0), block["doc_id"].is_valid()
                table["n"], table["key"] = np.diff(at), set_keys(value, at)
                doc = np.repeat(np.arange(len(block), dtype=np.uint32), np.diff(at))
                order = np.argsort(value, kind="stable")
                value, doc = value[order], doc[order]
                first = np.flatnonzero(np.r_[True, value[1:] != value[:-1]]) if len(value) else np.zeros(0, np.int64)
                owner = np.where(np.diff(np.r_[first, len(value)]) > 1, SHARED, doc[first]).astype(np.uint32)
                value = value[first]
                edge = np.searchsorted(_fragment(value, fragments), np.arange(fragments + 1))
                small = np.uint16 if len(block) < 65535 else np.uint32
                owner = owner.astype(small)
                yield pa.RecordBatch.from_pydict({
                    "fragment": pa.array(range(fragments), pa.int32()), "block": pa.array([TaskContext.get().partitionId() << 32 | part] * fragments, pa.int64()),
                    "documents": pa.array([table.tobytes()] + [None] * (fragments - 1), pa.binary()), "size": pa.array([len(block)] * fragments, pa.int32()),
                    "grams": pa.array([value[a:b].astype(np.uint32).tobytes() for a, b in zip(edge[:-1], edge[1:], strict=True)], pa.binary()),
                    "owners": pa.array([owner[a:b].tobytes() for a, b in zip(edge[:-1], edge[1:], strict=True)], pa.binary())})
                part += 1

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        grams = np.concatenate([np.frombuffer(g, np.uint32) for g in rows["grams"]])
        kinds = [np.uint16 if size < 65535 else np.uint32 for size in rows["size"]]
        owners = [np.frombuffer(o, k) for o, k in zip(rows["owners"], kinds, strict=True)]
        order = np.argsort(grams, kind="stable")
        new = np.r_[True, grams[order][1:] != grams[order][:-1], True]
        single = np.zeros(len(grams), bool)
        single[order] = new[1:] & new[:-1] if len(grams) else False
        edge, out = np.cumsum([0, *map(len, owners)]), []
        for k, (owner, kind, size) in enumerate(zip(owners, kinds, rows["size"], strict=True)):
            mine = owner[single[edge[k]:edge[k + 1]]]
            out.append(np.bincount(mine[mine != np.iinfo(kind).max], minlength=size).astype(np.uint32).tobytes())
        return pd.DataFrame({"block": rows["block"], "documents": rows["documents"], "alone": out})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        table = np.frombuffer(next(d for d in rows["documents"] if d is not None), DOCUMENT)
        alone = np.sum([np.frombuffer(a, np.uint32) for a in rows["alone"]], axis=0)
        return pd.DataFrame({"doc_id": pd.array(table["doc_id"], "Int64").copy(), "n": table["n"], "key": [k.tobytes() for k in table["key"]],
                             "alone": alone.astype(np.int64)}).assign(doc_id=lambda d: d["doc_id"].where(table["known"] == 1))

    source = docs.select(F.col(id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return (source.mapInArrow(cut, "fragment int, block long, documents binary, size int, grams binary, owners binary")
            .groupBy("fragment").applyInPandas(count, "block long, documents binary, alone binary")
            .groupBy("block").applyInPandas(add, "doc_id long, n long, key binary, alone long"))


def _write(df: DataFrame, path: str) -> DataFrame:
    """Write a step's result to the shared folder and go on from the files, so that a lost executor costs little."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _picked(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows whose doc_id is wanted, and a few others: a Bloom filter, each id with three bits of one word.

    Up to eight ids share a word; beyond eight million ids more do, and more rows pass in vain.
    """
    words = min(FILTER_WORDS, 1 << (wanted.count() // 8).bit_length())
    hashed = F.xxhash64("doc_id")
    bits = F.lit(0).cast("long")
    for place in (0, 6, 12):
        bits = bits.bitwiseOR(F.expr(f"shiftleft(1L, cast(shiftright(xxhash64(doc_id), {place}) & 63 as int))"))
    word = F.pmod(F.shiftright(hashed, 18), F.lit(words))
    table = wanted.groupBy(word.alias("__word")).agg(F.bit_or(bits).alias("__bits"))
    return (rows.join(F.broadcast(table), word == F.col("__word"))
            .where(F.col("__bits").bitwiseAND(bits) == bits).select(*rows.columns))


def components(edges: DataFrame, folder: str) -> DataFrame:
    """The least node that each node of ``edges`` (a, b) is connected with: node, least.

    In turns, every node's larger and smaller neighbours are tied to its least one, until nothing
    changes; the number of turns grows with the logarithm of the longest path.
    """
    edges, before = _write(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), f"{folder}/0"), None
    turn = 0
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
        edges = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        tied = edges.join(least, "a").select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("least").alias("b"))
        turn += 1
        edges = _write(tied.where("a != b").distinct(), f"{folder}/{turn}")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("least"))
        before = now


def _linked(pairs: DataFrame, segments: DataFrame) -> DataFrame:
    """The pairs (a, b with sizes na, nb) that are similar enough, by the overlaps in each fragment."""
    left = segments.select(F.col("node").alias("a"), "fragment", F.col("grams").alias("left"))
    right = segments.select(F.col("node").alias("b"), "fragment", F.col("grams").alias("right"))
    overlap = (pairs.join(left, "a").join(right, ["b", "fragment"])
               .groupBy("a", "b", "na", "nb").agg(F.sum(F.size(F.array_intersect("left", "right"))).alias("both")))
    return overlap.where("100 * both >= 75 * (na + nb - both)").select("a", "b")


def _possible(n: Column, at: Column, m: Column, other: Column) -> Column:
    """Whether sets of n and m shingles can be linked if the first that they share come after ``at`` and ``other`` shingles."""
    return 175 * F.least(n - at, m - other) >= 75 * (n + m)


def similar_groups(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id, the least doc_id that links lead to.

    Documents without words are linked with nothing.  Rows with a null id keep a null component_id unless
    a document with the same shingles has an id; they lead to no other.  Repeated rows stay.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "similarity")
    described = _write(describe(docs, id, text), f"{folder}/documents")
    classes = described.where("n > 0").groupBy("key").agg(F.min("doc_id").alias("first"), F.first("n").alias("n"), F.min("alone").alias("alone"))
    wanted = _write(classes.where("4 * alone <= n and first is not null").select(F.col("first").alias("doc_id"), "key"), f"{folder}/wanted")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                value, at = shingle_sets(block["text"])
                key = [k.tobytes() for k in set_keys(value, at)]
                same = pa.array([a == b for a, b in zip(key, block["key"].to_pylist(), strict=True)], pa.bool_())
                grams = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(value.view(np.int64)))
                yield pa.RecordBatch.from_arrays([block["doc_id"], block["key"], grams], ["doc_id", "key", "grams"]).filter(same)

    source = docs.select(F.col(id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    source = _picked(source, wanted).join(wanted, "doc_id")
    chosen = _write(source.select("doc_id", "key", "text").mapInArrow(sets, "doc_id long, key binary, grams array<long>")
                    .dropDuplicates(["key"]).select(F.struct("doc_id", "key").alias("node"), "grams"), f"{folder}/sets")

    grams = chosen.select("node", F.size("grams").alias("n"), F.explode("grams").alias("gram"))
    often = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("often")).where("often > 1")
    ordered = grams.join(often, "gram").groupBy("node", "n").agg(F.sort_array(F.collect_list(F.struct("often", "gram"))).alias("shared"))
    prefix = (F.col("n") - F.ceil(F.col("n") * 3 / 4) + 1).cast("int")
    alone = F.col("n") - F.size("shared")
    entries = _write(ordered.where(prefix > alone)
                     .select("node", "n", alone.alias("alone"), F.posexplode(F.slice("shared", F.lit(1), prefix - alone)).alias("k", "entry"))
                     .select("node", "n", (F.col("alone") + F.col("k")).alias("at"), F.col("entry.gram").alias("gram")), f"{folder}/entries")
    # Cut the range of shingles into equal fragments.
    segments = (chosen.select("node", F.explode("grams").alias("gram")).groupBy("node", F.pmod(F.shiftright("gram", 60), F.lit(OVERLAP_FRAGMENTS)).alias("fragment"))
                .agg(F.collect_list("gram").alias("grams")))

    pivots = entries.groupBy("gram").agg(F.min_by(F.struct("node", "n", "at"), F.struct(F.col("at") / F.col("n"), "node")).alias("pivot"),
                                         F.count(F.lit(1)).alias("members")).where("members > 1")
    near = (entries.join(pivots, "gram").where(F.col("node") != F.col("pivot.node"))
            .where(_possible(F.col("n"), F.col("at"), F.col("pivot.n"), F.col("pivot.at")))
            .select(F.col("node").alias("a"), F.col("pivot.node").alias("b"), F.col("n").alias("na"), F.col("pivot.n").alias("nb")).distinct())
    groups = components(_linked(near, segments), f"{folder}/first")

    labelled = entries.join(groups, "node", "left").withColumn("label", F.coalesce("least", "node")).drop("least")
    mixed = labelled.groupBy("gram").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low != high").select("gram")
    labelled = _write(labelled.join(mixed, "gram", "left_semi"), f"{folder}/mixed")
    early = F.col("at") < F.col("n") - F.ceil(F.col("n") * 6 / 7) + 1  # where the smaller of two linked sets shares its first
    smaller = labelled.where(early).select("gram", *(F.col(c).alias(f"{c}_") for c in ("node", "n", "at", "label")))
    rest = (labelled.join(smaller, "gram").where("label != label_ and (n_ < n or n_ = n and node_ < node)")
            .where(_possible(F.col("n"), F.col("at"), F.col("n_"), F.col("at_")))
            .select(F.col("node").alias("a"), F.col("node_").alias("b"), F.col("n").alias("na"), F.col("n_").alias("nb"), "label", "label_").distinct())
    rest = _write(rest, f"{folder}/rest")
    late = _linked(rest.drop("label", "label_"), segments).join(rest, ["a", "b"]).select(F.col("label").alias("a"), F.col("label_").alias("b"))
    joined = components(late, f"{folder}/second").select(F.col("node").alias("label"), F.col("least").alias("lower"))

    nodes = (chosen.select("node").join(groups, "node", "left").withColumn("label", F.coalesce("least", "node")).join(joined, "label", "left")
             .select(F.col("node.key").alias("key"), F.coalesce("lower", "label")["doc_id"].alias("component")))
    result = classes.select("key", "first").join(nodes, "key", "left").select("key", F.coalesce("component", "first").alias("component"))
    return (described.withColumn("key", F.when(F.col("n") > 0, F.col("key"))).join(result, "key", "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """``similar_groups`` of the documents table."""
    return similar_groups(spark.read.parquet(f"{root}/documents.parquet"))
