"""Passages of benchmark items inside documents, by searching for many word patterns at once.

Words are numbered by the vocabulary of the items; all other words share one number.  Every run of
ten item words is a pattern.  Patterns of one length are searched together: a table tells for each
pair of words how far the next possible end of a pattern lies ahead, so most places are never
looked at.  Where that distance is zero, the hash of the words up to there selects a bucket of
patterns, and the words themselves are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.llm.terms import Terms, item_blocks
from shelfwise.llm.words import PLACES, blocks, mix
from shelfwise.sources.workspace import as_table

WIDTH = 10
#: Words that one search position passes; positions move side by side.
STRETCH = 512
FIELDS = [
    T.StructField("n_words", T.LongType()), T.StructField("n_hit", T.LongType()), T.StructField("items", T.ArrayType(T.StringType())),
    T.StructField("passages", T.ArrayType(T.StructType([T.StructField("first", T.LongType()), T.StructField("last", T.LongType())])))]


def numbers(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """The place of each word in the vocabulary, or -1."""
    return pc.index_in(words, value_set=vocabulary).fill_null(-1).to_numpy()


class Patterns:
    """Distinct runs of ``size`` words, one per row of ``words``, and the items that hold each."""

    def __init__(self, words: np.ndarray, items: np.ndarray):
        self.size, self.block = words.shape[1], min(2, words.shape[1])
        order = np.lexsort((items, *words.T[::-1]))
        words, items = words[order], items[order]
        new = np.r_[True, (words[1:] != words[:-1]).any(axis=1)]
        fresh = new | np.r_[True, items[1:] != items[:-1]]
        self.first_item = np.r_[np.flatnonzero(new[fresh]), fresh.sum()]
        self.items, words = items[fresh], words[new]
        key = self._keys(words)
        order = np.argsort(key, kind="stable")
        self.words, self.keys, self.number = words[order], key[order], order
        self.mask = np.int64((1 << max(12, (8 * words.size).bit_length())) - 1)
        self.ahead = np.full(self.mask + 1, self.size - self.block + 1, np.uint8)
        for end in range(self.block, self.size + 1):
            self.ahead[self._slot(words[:, end - self.block], words[:, end - 1])] = self.size - end

    def _slot(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        return (first * np.int64(0x9E3779B1) + last * np.int64(0x85EBCA6B) >> np.int64(7)) & self.mask

    def _keys(self, words: np.ndarray) -> np.ndarray:
        return mix((mix(words) * PLACES[:self.size]).sum(axis=1, dtype=np.uint64))

    def find(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of the last word and number of the pattern of every occurrence in ``text``."""
        at = np.arange(self.size - 1, len(text), STRETCH)
        stop, ends = np.minimum(at + STRETCH, len(text)), [np.zeros(0, np.int64)]
        while len(at):
            ahead = self.ahead[self._slot(text[at - self.block + 1], text[at])]
            ends.append(at[ahead == 0])
            at = at + np.maximum(ahead, 1)
            at, stop = at[at < stop], stop[at < stop]
        ends = np.concatenate(ends)
        words = text[ends[:, None] + np.arange(1 - self.size, 1)]
        key = self._keys(words)
        low, high = np.searchsorted(self.keys, key), np.searchsorted(self.keys, key, side="right")
        places, patterns = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        while (low < high).any():
            ends, words, low, high = (x[low < high] for x in (ends, words, low, high))
            same = (self.words[low] == words).all(axis=1)
            places.append(ends[same])
            patterns.append(self.number[low[same]])
            low = low + 1
        return np.concatenate(places), np.concatenate(patterns)


class Benchmark:
    """The patterns of a block of (id, text): runs of ``width`` words, or all words of a shorter item."""

    def __init__(self, items: list[tuple[str | None, str | None]], width: int):
        words = Terms(pa.array([text for _, text in items], pa.string()))
        self.ids = np.array([id or "" for id, _ in items], object)
        self.vocabulary = words.values.unique()
        text, self.patterns = numbers(words.values, self.vocabulary).astype(np.int64), []
        for size in np.unique(np.minimum(words.count, width)):
            if size:
                item = np.flatnonzero(np.minimum(words.count, width) == size)
                runs = words.count[item] - size + 1
                start = np.repeat(words.first[item], runs) + np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs)
                self.patterns.append(Patterns(text[start[:, None] + np.arange(size)], np.repeat(item, runs)))

    def search(self, texts: pa.Array, passages: list[list[dict]], items: list[list[str]]) -> list[pa.Array]:
        """``FIELDS`` of each text, with what earlier blocks of items found in it."""
        words = Terms(texts)
        base = words.first + np.arange(len(words.first))  # one empty place after each text keeps runs apart
        text = np.full(base[-1], -1, np.int64)
        text[np.arange(len(words.doc)) + words.doc] = numbers(words.values, self.vocabulary)
        edge = np.zeros(len(text) + 1, np.int64)
        named = [set(names or ()) for names in items]
        for doc, known in enumerate(passages):
            for run in known or ():
                edge[base[doc] + run["first"]] += 1
                edge[base[doc] + run["last"] + 1] -= 1
        for group in self.patterns:
            last, pattern = group.find(text)
            edge += np.bincount(last - group.size + 1, minlength=len(edge)) - np.bincount(last + 1, minlength=len(edge))
            doc = np.searchsorted(base, last, side="right") - 1
            pairs = np.sort(doc * len(group.words) + pattern)
            for doc, pattern in zip(*np.divmod(pairs[np.r_[True, pairs[1:] != pairs[:-1]]] if len(pairs) else pairs, len(group.words)), strict=True):
                named[doc].update(self.ids[group.items[group.first_item[pattern]:group.first_item[pattern + 1]]])
        hit = np.r_[False, np.cumsum(edge[:-1]) > 0, False]
        start, end = np.flatnonzero(hit[1:] & ~hit[:-1]), np.flatnonzero(hit[:-1] & ~hit[1:]) - 1
        doc = np.searchsorted(base, start, side="right") - 1
        runs = pa.StructArray.from_arrays([pa.array(start - base[doc]), pa.array(end - base[doc])], ["first", "last"])
        total = np.bincount(doc, weights=end - start + 1, minlength=len(texts)).astype(np.int64)
        at = np.r_[0, np.cumsum(np.bincount(doc, minlength=len(texts)))]
        return [pa.array(words.count.astype(np.int64)), pa.array(total), pa.array([sorted(names) for names in named], pa.list_(pa.string())),
                pa.ListArray.from_arrays(pa.array(at, pa.int32()), runs)]


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text",
                  width: int = WIDTH) -> DataFrame:
    """The rows of ``docs`` with the benchmark passages in their texts.

    ``n_words`` counts a text's words and ``n_hit`` those inside a passage: ``width`` consecutive
    words of an item, or all words of a shorter one.  ``items`` lists the ids (as text, ascending, each once) of the
    items with a passage there, ``passages`` the first and last word of each stretch that passages
    cover.  Null texts have no words; a null id is listed as ''.  New columns replace columns of
    the same name.  Items are searched in blocks of bounded size, each against all documents.
    """
    spark = docs.sparkSession
    names = [f.name for f in FIELDS]
    rest = docs.select(*(c for c in docs.columns if c not in names), F.col(text).alias("__text"))
    schema = T.StructType([*rest.schema.fields, *FIELDS])
    rows = rest.select("*", *(F.lit(None).cast(f.dataType).alias(f.name) for f in FIELDS))

    def search(rows: DataFrame, items: list[tuple]) -> DataFrame:
        shared = spark.sparkContext.broadcast(Benchmark(items, width))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in blocks(batch, "__text"):
                    found = shared.value.search(part["__text"], part["passages"].to_pylist(), part["items"].to_pylist())
                    yield pa.RecordBatch.from_arrays([*part.columns[:-len(FIELDS)], *found], schema.names)

        return rows.mapInArrow(run, schema)

    for k, items in enumerate(item_blocks(benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text")), "id", "text")):
        rows = search(as_table(rows, "passages") if k else rows, items)
    return rows.drop("__text")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """What each document shares with the benchmark."""
    found = find_passages(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"), spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
