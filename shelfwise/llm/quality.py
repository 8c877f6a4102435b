"""Quality rules over document texts, cheapest rejections first.

Each rule is timed on a sample, together with the share of texts that it rejects.  Rules then
run by rejections per second, and a text that one rule rejects is not measured for the next.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.llm.words import Words, by_text, blocks, span_hashes

SAMPLED_TEXTS = 500
SYMBOLS = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])
CAPITALS = np.isin(np.arange(256), np.arange(ord("A"), ord("Z") + 1))
LETTERS = CAPITALS | np.isin(np.arange(256), np.arange(ord("a"), ord("z") + 1))


def _per_text(words: Words, marked: np.ndarray) -> np.ndarray:
    """How many marked bytes each text has."""
    return np.diff(np.r_[0, np.cumsum(marked)][words.at])


def word_chars(words: Words) -> np.ndarray:
    """Code points in words."""
    total = np.r_[0, np.cumsum((words.data & 0xC0) != 0x80)]
    inside = np.r_[0, np.cumsum(total[words.end] - total[words.start])]
    return np.diff(inside[words.first])


def lines(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text of each line that has a word."""
    cut = np.unique(np.r_[words.at[:-1], np.flatnonzero(words.data == 10) + 1])
    used = np.unique(np.searchsorted(cut, words.start, side="right") - 1)
    end = np.minimum(np.r_[cut[1:], len(words.data)][used], len(words.data))
    end = end - (words.data[end - 1] == 10)
    return cut[used], end, np.searchsorted(words.at, cut[used], side="right") - 1


def n_lines(words: Words) -> np.ndarray:
    return np.bincount(lines(words)[2], minlength=len(words.count))


def n_dup_lines(words: Words) -> np.ndarray:
    """Lines that have a word and equal an earlier line of the text."""
    start, end, doc = lines(words)
    order, runs = by_text(doc, span_hashes(words.data, start, end))
    return np.bincount(doc, minlength=len(words.count)) - np.bincount(doc[order[runs]], minlength=len(words.count))


def n_repeat_words(words: Words) -> np.ndarray:
    """Words in windows of three words that the text has twice or more."""
    at, window = words.windows(3)
    order, runs = by_text(words.doc[at], window)
    often = np.repeat(np.diff(np.r_[runs, len(order)]) > 1, np.diff(np.r_[runs, len(order)]))
    marked = np.zeros(len(words.start) + 2, bool)
    for k in range(3):
        marked[at[order[often]] + k] = True
    return np.bincount(words.doc[marked[:len(words.start)]], minlength=len(words.count))


#: What can be measured of each text.
MEASURES: dict[str, Callable[[Words], np.ndarray]] = {
    "n_words": lambda w: w.count,
    "word_chars": word_chars,
    "n_symbols": lambda w: _per_text(w, SYMBOLS[w.data]),
    "n_lines": n_lines,
    "n_dup_lines": n_dup_lines,
    "n_repeat_words": n_repeat_words,
    "n_capitals": lambda w: _per_text(w, CAPITALS[w.data]),
    "n_letters": lambda w: _per_text(w, LETTERS[w.data]),
}


@dataclass(frozen=True)
class Rule:
    """Rejects a text when ``broken`` holds for the named measures."""

    name: str
    measures: tuple[str, ...]
    broken: Callable[..., np.ndarray]


RULES = (
    Rule("too short", ("n_words",), lambda words: words < 50),
    Rule("repeats itself", ("n_repeat_words", "n_words"), lambda repeats, words: 2 * repeats > words),
    Rule("symbols", ("n_symbols", "n_words"), lambda symbols, words: 10 * symbols > words),
    Rule("repeated lines", ("n_dup_lines", "n_lines"), lambda repeats, lines: 2 * repeats > lines),
    Rule("capitals", ("n_capitals", "n_letters"), lambda capitals, letters: 2 * capitals > letters),
)


def rule_order(docs: DataFrame, rules: Sequence[Rule], text: str = "text", sampled: int = SAMPLED_TEXTS) -> list[Rule]:
    """The rules by rejections per second on about ``sampled`` texts, measured where they lie; the order never changes a verdict."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rates = []
            for rule in rules:
                began = time.perf_counter()
                words = Words(batch["text"])
                broken = rule.broken(*(MEASURES[m](words) for m in rule.measures))
                rates.append(float(broken.sum()) / (time.perf_counter() - began))
            yield pa.RecordBatch.from_pydict({"rule": [r.name for r in rules], "rate": rates})

    sample = docs.select(F.col(text).alias("text")).sample(min(1.0, sampled / max(docs.count(), 1)), seed=1)
    rate = {r["rule"]: r["rate"] for r in sample.mapInArrow(run, "rule string, rate double").groupBy("rule").agg(F.sum("rate").alias("rate")).collect()}
    return sorted(rules, key=lambda r: -rate.get(r.name, 0.0))


def judge(docs: DataFrame, rules: Sequence[Rule] = RULES, report: Sequence[str] = (), text: str = "text") -> DataFrame:
    """The rows of ``docs`` with ``kept``: whether every rule lets the text pass, and the measures to ``report``.

    Reported measures are taken of every text.  A null text has no words.  New columns replace
    columns of the same name.
    """
    ordered = rule_order(docs, rules, text)
    fresh = ["kept", *report]
    source = docs.select(*(c for c in docs.columns if c not in fresh), F.col(text).alias("__text"))
    schema = T.StructType([*source.schema.fields[:-1], T.StructField("kept", T.BooleanType()), *(T.StructField(m, T.LongType()) for m in report)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "__text"):
                whole = Words(part["__text"])
                known = {m: MEASURES[m](whole) for m in report}
                kept, alive = np.ones(len(part), bool), np.arange(len(part))
                words, held = whole, dict(known)
                for rule in ordered:
                    for m in rule.measures:
                        if m not in held:
                            held[m] = MEASURES[m](words)
                    broken = rule.broken(*(held[m] for m in rule.measures))
                    if broken.any():
                        kept[alive[broken]] = False
                        alive, held = alive[~broken], {m: v[~broken] for m, v in held.items()}
                        if any(m not in held for r in ordered for m in r.measures):
                            words = Words(part["__text"].take(pa.array(alive)))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(kept), *(pa.array(v.astype(np.int64)) for v in known.values())], schema.names)

    return source.mapInArrow(run, schema)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict for every document."""
    judged = judge(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"),
                   report=["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"])
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"), "kept")
