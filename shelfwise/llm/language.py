"""Language of texts by a small bidirectional recurrent network over bytes.

Texts are read as windows: words, cut where they are longer than 24 bytes.  Two chains of gated
recurrent units, one from each end, give every byte a probability for each language.  A text's
score is the mean over all its bytes.  Equal windows are computed once and then looked up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.llm.tokens import Pieces, slices
from shelfwise.llm.words import SPACE, blocks, utf8

WINDOW, UNITS = 24, 12
#: Bounds of what is learned from: documents per language (on average), windows per document.
TRAINING_DOCS, TRAINING_WINDOWS = 300, 100
UNKNOWN = "und"


def windows(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Windows of the texts, each with the white space after it, and the index of each text's first window."""
    data, at = utf8(texts)
    start = np.zeros(len(data) + 1, bool)
    start[:-1] = ~SPACE[data]
    start[1:-1] &= SPACE[data[:-1]]
    start[at] = True
    start = np.flatnonzero(start[:-1])
    parts = -(-np.diff(np.r_[start, len(data)]) // WINDOW)
    step = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    start = np.repeat(start, parts) + WINDOW * step
    return slices(data, start), np.searchsorted(start, at)


def _grid(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The pieces' bytes as rows of one width, and their lengths."""
    size = np.fromiter(map(len, pieces), np.int64, len(pieces))
    grid = np.zeros((len(pieces), int(size.max(initial=1))), np.uint8)
    grid[np.arange(grid.shape[1]) < size[:, None]] = np.frombuffer(b"".join(pieces), np.uint8)
    return grid, size


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.float32(0.5) * (np.tanh(np.float32(0.5) * x) + np.float32(1))


class Network:
    """Weights: per direction a row for each byte (W), the recurrence (U); then the output layer (V, c)."""

    def __init__(self, languages: list[str], seed: int = 7):
        rng = np.random.default_rng(seed)

        def draw(*shape: int) -> np.ndarray:
            return (0.3 * rng.standard_normal(shape)).astype(np.float32)

        self.languages = languages
        self.weights = {f"W{d}": draw(256, 3 * UNITS) for d in "fb"} | {f"U{d}": draw(UNITS, 3 * UNITS) for d in "fb"}
        self.weights |= {"V": draw(2 * UNITS, len(languages)), "c": np.zeros(len(languages), np.float32)}

    def _chain(self, grid: np.ndarray, mask: np.ndarray, d: str, keep: list | None = None) -> np.ndarray:
        """States after each byte, read forwards (f) or backwards (b); padding leaves a state as it is."""
        W, U, H = self.weights[f"W{d}"], self.weights[f"U{d}"], UNITS
        out, h = np.empty((grid.shape[1], len(grid), H), np.float32), np.zeros((len(grid), H), np.float32)
        for t in range(grid.shape[1]) if d == "f" else reversed(range(grid.shape[1])):
            x, r = W[grid[:, t]], h @ U
            gates = _sigmoid(x[:, :2 * H] + r[:, :2 * H])
            new = np.tanh(x[:, 2 * H:] + gates[:, H:] * r[:, 2 * H:])
            step = mask[:, t, None] * (1 - gates[:, :H])
            if keep is not None:
                keep.append((t, h, gates, new, r[:, 2 * H:]))
            h = h + step * (new - h)
            out[t] = h
        return out

    def positions(self, grid: np.ndarray, mask: np.ndarray, keep: dict | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Language probabilities at every byte, and the states they come from."""
        keep = keep if keep is not None else {"f": None, "b": None}
        states = np.concatenate([self._chain(grid, mask, d, keep[d]) for d in "fb"], axis=2)
        score = states @ self.weights["V"] + self.weights["c"]
        score = np.exp(score - score.max(2, keepdims=True))
        return score / score.sum(2, keepdims=True), states

    def gradients(self, pieces: list[bytes], target: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy over all bytes, by backpropagation through time."""
        grid, size = _grid(pieces)
        mask = (np.arange(grid.shape[1]) < size[:, None]).astype(np.float32)
        keep = {"f": [], "b": []}
        error, states = self.positions(grid, mask, keep)
        error[:, np.arange(len(target)), target] -= 1
        error *= (mask / mask.sum()).T[:, :, None]
        out = {"V": np.einsum("tnh,tnl->hl", states, error), "c": error.sum((0, 1))}
        back, H = error @ self.weights["V"].T, UNITS
        for k, d in enumerate("fb"):
            U, dW, dU = self.weights[f"U{d}"], np.zeros((256, 3 * H), np.float32), np.zeros((H, 3 * H), np.float32)
            dh = np.zeros((len(grid), H), np.float32)
            for t, h, gates, new, r in reversed(keep[d]):
                dh = dh + back[t, :, k * H:(k + 1) * H]
                z, reset, m = gates[:, :H], gates[:, H:], mask[:, t, None]
                dn = dh * m * (1 - z) * (1 - new ** 2)
                da = np.concatenate([-dh * m * (new - h) * z * (1 - z), dn * r * reset * (1 - reset), dn], axis=1)
                np.add.at(dW, grid[:, t], da)
                da[:, 2 * H:] *= reset
                dU += h.T @ da
                dh = dh * (1 - m * (1 - z)) + da @ U.T
            out |= {f"W{d}": dW, f"U{d}": dU}
        return out

    def fit(self, pieces: list[bytes], target: np.ndarray, steps: int = 700, size: int = 512, rate: float = 0.02) -> Network:
        """Adam over random batches."""
        rng = np.random.default_rng(1)
        first, second = ({k: np.zeros_like(w) for k, w in self.weights.items()} for _ in range(2))
        for step in range(1, steps + 1):
            pick = rng.integers(0, len(pieces), size)
            for k, g in self.gradients([pieces[i] for i in pick], target[pick]).items():
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.01 * (g ** 2 - second[k])
                speed = rate * (1 - step / (steps + 1))
                self.weights[k] -= speed * first[k] / (1 - 0.9 ** step) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-6)
        return self

    def sums(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The probabilities of each piece, summed over its bytes; windows of like length share a pass."""
        out = np.zeros((len(pieces), len(self.languages)), np.float32)
        order = np.argsort(np.fromiter(map(len, pieces), np.int64, len(pieces)), kind="stable")
        for at in range(0, len(order), 4096):
            some = order[at:at + 4096]
            grid, size = _grid([pieces[k] for k in some])
            mask = (np.arange(grid.shape[1]) < size[:, None]).astype(np.float32)
            out[some] = np.einsum("tnl,nt->nl", self.positions(grid, mask)[0], mask)
        return out.ravel(), np.full(len(pieces), len(self.languages))


def train(docs: DataFrame, lang: str = "lang", text: str = "text") -> Network | None:
    """Learn from windows spread over whole texts of about TRAINING_DOCS documents of each language; None without any.

    A text that repeats is learned from once, so that copies can't exceed that bound.
    """
    known = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang is not null and text is not null")
    counts = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts:
        return None
    share = F.create_map(*(F.lit(x) for lang, n in sorted(counts.items()) for x in (lang, min(1.0, TRAINING_DOCS / n))))
    chosen = known.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20)).distinct()

    def some(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces, first = windows(batch["text"])
            pick = [np.unique(np.linspace(a, b - 1, min(TRAINING_WINDOWS, b - a)).astype(int)) for a, b in zip(first[:-1], first[1:], strict=True)]
            doc = np.repeat(np.arange(len(batch)), [len(p) for p in pick])
            yield pa.RecordBatch.from_arrays([batch["lang"].take(pa.array(doc)), pieces.take(pa.array(np.concatenate(pick).astype(int)))], ["lang", "piece"])

    sample = chosen.mapInArrow(some, "lang string, piece binary").toPandas().sort_values(["lang", "piece"])
    languages = sorted(counts)
    target = np.array([languages.index(x) for x in sample["lang"]])
    if not len(target):
        return None
    weight = (1 / np.bincount(target, minlength=len(languages)).clip(1))[target]  # languages count alike
    even = np.random.default_rng(0).choice(len(target), len(target), p=weight / weight.sum())
    return Network(languages).fit([bytes(p) for p in sample["piece"].to_numpy()[even]], target[even])


def predict(docs: DataFrame, network: Network | None, text: str = "text") -> DataFrame:
    """The rows of ``docs`` with lang_pred and its score from 0 to 1.

    A text that is null or has no letter is ``und`` with score 0, as is every text without a network.
    New columns replace columns of the same name.
    """
    source = docs.select(*(c for c in docs.columns if c not in ("lang_pred", "score")), F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("__letters"),
                         F.col(text).alias("__text"))
    schema = T.StructType([*source.schema.fields[:-2], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(network.sums, np.float32) if network else None
        for batch in batches:
            for part in blocks(batch, "__text"):
                letters = part["__letters"].to_numpy(zero_copy_only=False)
                best, score = np.full(len(part), UNKNOWN, object), np.zeros(len(part))
                if network and letters.any():
                    cut, first = windows(part["__text"])
                    each = pieces(cut)[0].reshape(len(cut), -1)
                    total = np.concatenate([np.zeros((1, each.shape[1])), np.cumsum(each, axis=0, dtype=np.float64)])
                    total = total[first[1:]] - total[first[:-1]]
                    mean = total / np.maximum(total.sum(1, keepdims=True), 1e-9)
                    best[letters] = np.array(network.languages, object)[mean.argmax(1)][letters]
                    score[letters] = mean.max(1).clip(0, 1)[letters]
                yield pa.RecordBatch.from_arrays([*part.columns[:-2], pa.array(best, pa.string()), pa.array(score)], schema.names)

    return source.mapInArrow(run, schema)


def held_out(id: str = "doc_id") -> Column:
    """A quarter of the documents, by their id, which training never sees."""
    return F.coalesce(F.crc32(F.col(id).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Learn from three quarters of the labelled documents and name the language of every document."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return predict(docs.select("doc_id", held_out().alias("held_out"), "text"), train(docs.where(~held_out()))).select(
        "doc_id", "held_out", "lang_pred", "score")
