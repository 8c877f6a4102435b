"""How far the word use of a corpus's sources lies apart, language by language.

Every source's share of each term is compared with every other source of the language, over the
whole vocabulary.  Most terms are rare, so sources use very many of them equally often.  The
vocabulary is therefore put in an order in which terms with equal counts lie together, and each
source's column of counts is stored as runs of equal numbers.  Two columns are compared run by
run: where their runs overlap, one difference counts for all terms of the overlap.

The order is cut into fragments, which are compared separately and summed per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.terms import Terms
from shelfwise.llm.words import blocks
from shelfwise.sources.workspace import as_table

LEAST_DOCUMENTS, LISTED_TERMS = 10, 10
#: Counts that one fragment of the vocabulary may hold.
FRAGMENT_CELLS = 1_000_000
PARTS = 10 ** 9


def share(count: np.ndarray, total: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """1 + floor(10^9 (count + 2) / (total + 2 terms)), three digits at a time, so that 64 bits suffice."""
    over = np.asarray(total + 2 * terms, np.int64)
    part, rest = np.divmod(count + 2, over)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, over)
        part = part * 1000 + digits
    return part + 1


def difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """floor((p - q)^2 / (p + q)) of shares."""
    return (p - q) ** 2 // (p + q)


def _runs(sorted_keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys starts."""
    return np.flatnonzero(np.r_[True, sorted_keys[1:] != sorted_keys[:-1]]) if len(sorted_keys) else np.zeros(0, np.int64)


def term_counts(docs: DataFrame) -> DataFrame:
    """lang, source, term, occurrences and documents, from the columns lang, source and text (null: '')."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "text"):
                terms = Terms(part["text"], digits=False)
                groups = [part[c].dictionary_encode() for c in ("lang", "source")]
                lang, source = (g.indices.to_numpy().astype(np.int64) for g in groups)
                words = terms.values.dictionary_encode()
                size, sources = len(words.dictionary), len(groups[1].dictionary)
                key = np.sort(terms.doc * size + words.indices.to_numpy())
                first = _runs(key)
                often, (doc, code) = np.diff(np.r_[first, len(key)]), np.divmod(key[first], max(size, 1))
                key = (lang * sources + source)[doc] * size + code
                order = np.argsort(key)
                first = _runs(key[order])
                group, code = np.divmod(key[order[first]], max(size, 1))
                occurrences = np.add.reduceat(often[order], first) if len(first) else first
                yield pa.RecordBatch.from_arrays([
                    groups[0].dictionary.take(pa.array(group // sources)), groups[1].dictionary.take(pa.array(group % sources)),
                    words.dictionary.take(pa.array(code)).cast(pa.large_string()).cast(pa.string()), pa.array(occurrences),
                    pa.array(np.diff(np.r_[first, len(order)]))], ["lang", "source", "term", "n", "docs"])

    return (docs.mapInArrow(count, "lang string, source string, term string, n long, docs long")
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def _column(rows: np.ndarray, count: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A column as runs: the term at which each begins, and its count.

    ``rows`` (ascending) are the distinct count vectors in which a source has ``count``; vector k
    covers the terms from ``start[k]`` to ``start[k + 1]``.
    """
    filled = np.zeros(2 * len(rows) + 1, np.int64)
    at = np.zeros(2 * len(rows) + 1, np.int64)
    at[1::2], at[2::2], filled[1::2] = start[rows], start[rows + 1], count
    kept = np.r_[at[1:] > at[:-1], at[-1] < start[-1]]  # drops the empty runs between neighbours
    at, filled = at[kept], filled[kept]
    new = np.r_[True, filled[1:] != filled[:-1]]
    return at[new], filled[new]


def compare_columns(vectors: pd.DataFrame, totals: pd.DataFrame) -> pd.DataFrame:
    """Summed differences of each pair of sources over one fragment of a language's vocabulary.

    ``vectors`` has one row per distinct vector of counts: ``terms`` that have it, and the
    ``sources`` and ``counts`` that are not zero.  ``totals`` has n and terms of every source.
    """
    totals = totals.sort_values("source", ignore_index=True)
    place = {s: k for k, s in enumerate(totals["source"])}
    cells = [np.array([place[s] for s in row], np.int64) for row in vectors["sources"]]
    order = sorted(range(len(vectors)), key=lambda k: (cells[k].tolist(), vectors["counts"].iloc[k].tolist()))
    start = np.r_[0, np.cumsum(vectors["terms"].to_numpy()[order])].astype(np.int64)
    source = np.concatenate([cells[k] for k in order])
    count = np.concatenate([vectors["counts"].iloc[k] for k in order]).astype(np.int64)
    row = np.repeat(np.arange(len(order)), [len(cells[k]) for k in order])
    by_source = np.argsort(source, kind="stable")
    edge = np.searchsorted(source[by_source], np.arange(len(totals) + 1))
    columns = []
    for k, (n, terms) in enumerate(zip(totals["n"], totals["terms"], strict=True)):
        mine = by_source[edge[k]:edge[k + 1]]
        at, filled = _column(row[mine], count[mine], start)
        columns.append((at, share(filled, n, terms)))
    out = []
    for a, (left, p) in enumerate(columns):
        for b in range(a + 1, len(columns)):
            right, q = columns[b]
            cut = np.sort(np.concatenate([left, right]))
            overlap = np.diff(np.r_[cut, start[-1]])
            f = difference(p[np.searchsorted(left, cut, side="right") - 1], q[np.searchsorted(right, cut, side="right") - 1])
            out.append((totals["source"][a], totals["source"][b], int(f @ overlap)))
    return pd.DataFrame(out, columns=["source", "item", "value"]).assign(lang=totals["lang"].iloc[0])


def source_divergence(docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text",
                      least: int = LEAST_DOCUMENTS, listed: int = LISTED_TERMS) -> DataFrame:
    """Per source of each language, how far the other sources are, and the terms it overuses most.

    Null text, language and source count as ''.  Terms in fewer than ``least`` documents of the
    language are left out.  Rows of part ``pair`` name every other source of the language, those of
    part ``term`` the first ``listed`` terms; equal values are ranked by item in byte order.
    Repeated rows count as often as they occur; an empty table gives no rows.
    """
    rows = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(n) for n, c in (("lang", lang), ("source", source), ("text", text))))
    kept = as_table(term_counts(rows).groupBy("lang", "term")
                    .agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"), F.sort_array(F.collect_list(F.struct("source", "n"))).alias("cells"))
                    .where(F.col("docs") >= least).drop("docs"), "terms")
    cells = kept.select("lang", "term", F.col("n").alias("all"), F.inline("cells"))
    languages = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("n").alias("lang_n"))
    totals = as_table(rows.select("lang", "source").distinct()
                      .join(cells.groupBy("lang", "source").agg(F.sum("n").alias("n")), ["lang", "source"], "left")
                      .join(languages, "lang", "left").fillna(0), "totals")

    vectors = kept.groupBy("lang", "cells").agg(F.count(F.lit(1)).alias("terms"))
    size = kept.agg(F.sum(F.size("cells"))).first()[0] or 0
    fragments = 1 + size // FRAGMENT_CELLS
    vectors = vectors.select("lang", F.pmod(F.xxhash64("cells"), F.lit(fragments)).cast("long").alias("fragment"), "terms",
                             F.col("cells.source").alias("sources"), F.col("cells.n").alias("counts"))
    everywhere = totals.where("terms > 0").withColumn("fragment", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(fragments - 1).cast("long"))))

    def compare(vectors: pd.DataFrame, totals: pd.DataFrame) -> pd.DataFrame:
        columns = ["lang", "source", "item", "value"]
        return compare_columns(vectors, totals)[columns] if len(vectors) else pd.DataFrame(columns=columns, dtype=object)

    once = (vectors.groupBy("lang", "fragment").cogroup(everywhere.groupBy("lang", "fragment"))
            .applyInPandas(compare, "lang string, source string, item string, value long")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    no_terms = totals.where("terms = 0").select("lang", "source")
    unused = no_terms.join(no_terms.select("lang", F.col("source").alias("item")), "lang").where("source != item").withColumn("value", F.lit(0).cast("long"))
    pairs = once.unionByName(once.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")).unionByName(unused)

    def overused(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, whole, total, lang_n, terms = (batch[c].to_numpy() for c in ("n", "all", "total", "lang_n", "terms"))
            p, q = share(n, total, terms), share(whole, lang_n, terms)
            yield pa.RecordBatch.from_arrays([batch["lang"], batch["source"], batch["term"], pa.array(difference(p, q))],
                                             ["lang", "source", "item", "value"]).filter(pa.array(p > q))

    known = cells.join(totals.select("lang", "source", F.col("n").alias("total"), "lang_n", "terms"), ["lang", "source"])
    terms = known.mapInArrow(overused, "lang string, source string, item string, value long")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    top = terms.withColumn("rank", rank).where(F.col("rank") <= listed)
    return (pairs.withColumn("rank", rank).withColumn("part", F.lit("pair")).unionByName(top.withColumn("part", F.lit("term")))
            .select("lang", "source", "part", "item", "value", "rank"))


def divergence_audit(spark: SparkSession, root: str) -> DataFrame:
    """``source_divergence`` of the documents table."""
    return source_divergence(spark.read.parquet(f"{root}/documents.parquet"))
