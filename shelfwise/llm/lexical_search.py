"""The best documents for each of many text queries, by weighted term overlap.

A document is a vector of impacts, one per term that some query has; a query is a vector of term
weights; the score is their product.  Vectors are taken by descending length in buckets.  Once
a query has enough results, the least of them is the score to reach:

1. Lengths bound a product, so a bucket whose longest vector cannot reach it is passed over.
2. Inside a bucket, the query's heaviest terms are multiplied out and the rest is bounded by lengths.
3. What may still reach it is scored exactly, in integers.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.llm.terms import Terms, item_blocks
from shelfwise.llm.words import blocks
from shelfwise.sources.workspace import as_table

BEST = 20
BUCKET = 1000
#: Heaviest terms are multiplied out until the rest of the query has at most this share of its length.
REST = 0.3
NO_ID = np.iinfo(np.int64).max


def impact(often: np.ndarray, dampening: np.ndarray) -> np.ndarray:
    """What ``often`` occurrences of a term are worth in a document; grows ever more slowly."""
    return 1_000_000_000 * often // (1000 * often + 12 * dampening)


def dampening(length: np.ndarray, documents: int, terms: int) -> np.ndarray:
    """100 for a document of average length, a quarter of which grows with the length."""
    return np.array([75 + 25 * n * documents // terms for n in length.tolist()], np.int64)


def term_vectors(docs: DataFrame, id: str, text: str, vocabulary: pa.Array) -> DataFrame:
    """Of each document: doc_id, n (all its terms), and the vocabulary terms in it with how often each occurs."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "text"):
                words = Terms(part["text"])
                term = pc.index_in(words.values, value_set=shared.value).fill_null(-1).to_numpy()
                known = term >= 0
                key = np.sort(words.doc[known] * len(shared.value) + term[known])
                first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]]) if len(key) else key
                doc, term = np.divmod(key[first], max(len(shared.value), 1))
                at = pa.array(np.searchsorted(doc, np.arange(len(part) + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays([
                    part["doc_id"], pa.array(words.count.astype(np.int64)), pa.ListArray.from_arrays(at, pa.array(term.astype(np.int32))),
                    pa.ListArray.from_arrays(at, pa.array(np.diff(np.r_[first, len(key)]).astype(np.int32)))], ["doc_id", "n", "terms", "counts"])

    return docs.select(F.col(id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        count, "doc_id long, n long, terms array<int>, counts array<int>")


@dataclass
class Query:
    """Weighted terms, heaviest first; the first ``focus`` of them leave a rest of length ``rest``."""

    terms: np.ndarray
    weights: np.ndarray
    length: float
    focus: int
    rest: float

    @classmethod
    def of(cls, words: np.ndarray, weight: np.ndarray) -> Query:
        often = Counter(words.tolist())
        terms = np.array(sorted(often, key=lambda t: -weight[t] * often[t]), np.int64)
        weights = np.array([weight[t] * often[t] for t in terms], np.int64)
        left = np.sqrt(np.r_[np.cumsum(weights[::-1].astype(float) ** 2)[::-1], 0.0])
        focus = int(np.argmax(left <= REST * left[0]))
        return cls(terms, weights, left[0], focus, left[focus])


class Bucket:
    """Impact vectors of similar length."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, at: np.ndarray, terms: np.ndarray, impacts: np.ndarray):
        self.ids, self.lengths, self.at, self.terms, self.impacts = ids, lengths, at, terms, impacts
        order = np.argsort(terms, kind="stable")
        self.by_term, self.term_doc, self.term_impact = terms[order], np.repeat(np.arange(len(ids)), np.diff(at))[order], impacts[order].astype(float)

    def may_reach(self, query: Query, least: int) -> np.ndarray:
        """Vectors whose product with the query may be ``least`` or more."""
        focus = query.terms[:query.focus]
        low, high = np.searchsorted(self.by_term, focus), np.searchsorted(self.by_term, focus, side="right")
        place = np.repeat(low - np.r_[0, np.cumsum(high - low)[:-1]], high - low) + np.arange((high - low).sum())
        doc, value = self.term_doc[place], self.term_impact[place]
        product = np.bincount(doc, weights=value * np.repeat(query.weights[:query.focus], high - low), minlength=len(self.ids))
        left = np.maximum(self.lengths ** 2 - np.bincount(doc, weights=value ** 2, minlength=len(self.ids)), 0)
        return np.flatnonzero((product + query.rest * np.sqrt(left)) * (1 + 1e-6) + 1 >= least)  # with room for rounding

    def scores(self, query: Query, chosen: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """Exact products; ``weight`` is an array of zeros, one per term."""
        weight[query.terms] = query.weights
        size = self.at[chosen + 1] - self.at[chosen]
        begin = np.cumsum(size) - size
        place = np.repeat(self.at[chosen] - begin, size) + np.arange(size.sum())
        total = np.r_[0, np.cumsum(weight[self.terms[place]] * self.impacts[place])]
        weight[query.terms] = 0
        return total[begin + size] - total[begin]


class Search:
    """The ``best`` documents seen so far for each query."""

    def __init__(self, queries: list[Query], vocabulary: int, best: int):
        self.queries, self.best, self.weight = queries, best, np.zeros(vocabulary, np.int64)
        self.ids = [np.zeros(0, np.int64) for _ in queries]
        self.scores = [np.zeros(0, np.int64) for _ in queries]

    def add(self, ids: np.ndarray, at: np.ndarray, terms: np.ndarray, impacts: np.ndarray) -> None:
        squares = np.r_[0.0, np.cumsum(impacts.astype(float) ** 2)]
        lengths = np.sqrt(squares[at[1:]] - squares[at[:-1]]) * (1 + 1e-6)
        order = np.argsort(-lengths, kind="stable")
        for start in range(0, len(order), BUCKET):
            chosen = order[start:start + BUCKET]
            size = at[chosen + 1] - at[chosen]
            begin = np.r_[0, np.cumsum(size)]
            place = np.repeat(at[chosen] - begin[:-1], size) + np.arange(begin[-1])
            bucket = Bucket(ids[chosen], lengths[chosen], begin, terms[place], impacts[place])
            for k, query in enumerate(self.queries):
                least = int(self.scores[k][-1]) if len(self.scores[k]) == self.best else 1
                if query.length * bucket.lengths[0] * (1 + 1e-6) + 1 < least:
                    continue
                found = bucket.may_reach(query, least)
                score = bucket.scores(query, found, self.weight)
                found, score = found[score >= least], score[score >= least]
                if len(found):
                    score, id = np.r_[self.scores[k], score], np.r_[self.ids[k], bucket.ids[found]]
                    first = np.lexsort((id, -score))[:self.best]
                    self.scores[k], self.ids[k] = score[first], id[first]


def best_documents(docs: DataFrame, items: DataFrame, id: str = "doc_id", text: str = "text", item_id: str = "item_id",
                   item_text: str = "text", best: int = BEST) -> DataFrame:
    """item_id, rank, doc_id and score of the ``best`` documents for each row of ``items``; equal scores by ascending doc_id.

    Terms of a text are lower-cased runs of letters, digits and characters beyond ASCII; null texts have
    none.  A term weighs more the fewer documents have it.  Documents without a term of the item
    are not listed, rows with a null doc_id come last among equals, and repeated rows are ranked one
    by one.  Items are taken in blocks of bounded size, each against all documents.
    """
    spark, results = docs.sparkSession, []
    for block in item_blocks(items, item_id, item_text):
        words = Terms(pa.array([text for _, text in block], pa.string()))
        vocabulary = words.values.unique()
        vectors = as_table(term_vectors(docs, id, text, vocabulary), "vectors")
        documents, terms = vectors.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
        holding = dict(vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
        weight = [math.floor(1000 * math.log((2 * documents + 2) / (2 * holding.get(t, 0) + 1))) for t in range(len(vocabulary))]
        number = pc.index_in(words.values, value_set=vocabulary).to_numpy()
        queries = [Query.of(number[a:b], weight) for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
        shared = spark.sparkContext.broadcast((queries, len(vocabulary), documents, terms))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            queries, size, documents, total = shared.value
            search = Search(queries, size, best)
            for batch in batches:
                at = batch["terms"].offsets.to_numpy().astype(np.int64)
                often = batch["counts"].flatten().to_numpy().astype(np.int64)
                worth = impact(often, np.repeat(dampening(batch["n"].to_numpy(), documents, total or 1), np.diff(at)))
                search.add(batch["doc_id"].fill_null(NO_ID).to_numpy(), at - at[0], batch["terms"].flatten().to_numpy(), worth)
            count = [len(s) for s in search.scores]
            doc = np.concatenate([*search.ids, np.zeros(0, np.int64)])
            yield pa.RecordBatch.from_arrays([
                pa.array(np.repeat(np.arange(len(count)), count)), pa.array(doc, mask=doc == NO_ID),
                pa.array(np.concatenate([*search.scores, np.zeros(0, np.int64)]))], ["item", "doc_id", "score"])

        first = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        found = vectors.mapInArrow(run, "item long, doc_id long, score long").withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= best)
        names = spark.createDataFrame([(k, name) for k, (name, _) in enumerate(block)],
                                      T.StructType([T.StructField("item", T.LongType()), T.StructField("item_id", items.schema[item_id].dataType)]))
        results.append(found.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
    out = results[0]
    for more in results[1:]:
        out = out.unionByName(more)
    return out


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The documents nearest to each benchmark item."""
    return best_documents(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
