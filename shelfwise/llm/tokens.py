"""Token ids of whole texts: distinct pieces are encoded once and looked up from then on."""

from __future__ import annotations

import base64
import heapq
import os
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.llm import scanning
from shelfwise.llm.words import SPACE, blocks, utf8

#: Pieces a worker remembers before it drops the rare ones, and the longest piece worth remembering.
CACHED_PIECES, CACHED_BYTES = 400_000, 64
NONE = np.iinfo(np.int64).max


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def take_runs(flat: np.ndarray, at: np.ndarray, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs ``flat[at[i]:at[i + 1]]`` for each i of ``index`` one after another, and where each begins."""
    size = at[index + 1] - at[index]
    begin = np.r_[0, np.cumsum(size)]
    return flat[np.repeat(at[index] - begin[:-1], size) + np.arange(begin[-1])], begin


def binary(flat: np.ndarray, at: np.ndarray) -> pa.Array:
    """One binary value per run of ``flat``; ``at`` counts its elements."""
    return pa.Array.from_buffers(pa.large_binary(), len(at) - 1, [None, pa.py_buffer((at * flat.itemsize).astype(np.int64)),
                                                                  pa.py_buffer(np.ascontiguousarray(flat))]).cast(pa.binary())


class Pieces:
    """Ids of pieces, through a cache of limited size: the ids of known piece k are ``flat[at[k]:at[k + 1]]``.

    ``met`` counts the calls in which a known piece occurred; older calls weigh less.
    """

    def __init__(self, encode: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]], kind: type = np.uint32):
        self.encode = encode
        self.known, self.flat, self.at, self.met = {}, np.zeros(0, kind), np.zeros(1, np.int64), np.zeros(0, np.int64)

    def forget(self) -> None:
        """Keep the pieces met more than once, at most half of what fits."""
        keep = np.argsort(-self.met, kind="stable")[:CACHED_PIECES // 2]
        keep = keep[self.met[keep] > 1]
        names = list(self.known)
        self.known = {names[k]: place for place, k in enumerate(keep.tolist())}
        self.flat, self.at = take_runs(self.flat, self.at, keep)
        self.met = self.met[keep] // 2

    def __call__(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and where those of each piece begin."""
        coded = pieces.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False)
        if len(self.known) > CACHED_PIECES:
            self.forget()
        place = np.fromiter(map(self.known.get, distinct, repeat(-1)), np.int64, len(distinct))
        new = np.flatnonzero(place < 0)
        long = np.fromiter(map(len, distinct[new]), np.int64, len(new)) > CACHED_BYTES
        new = np.r_[new[~long], new[long]]
        unknown = distinct[new].tolist()
        flat, size = self.encode(unknown)
        place[new] = len(self.known) + np.arange(len(new))
        flat, at = np.concatenate([self.flat, flat]), np.r_[self.at, self.at[-1] + np.cumsum(size)]
        out = take_runs(flat, at, place[coded.indices.to_numpy(zero_copy_only=False)])
        worth = len(new) - int(long.sum())
        self.known.update(zip(unknown[:worth], place[new[:worth]].tolist(), strict=True))
        self.flat, self.at = flat[:at[len(self.known)]], at[:len(self.known) + 1]
        self.met = np.r_[self.met, np.zeros(worth, np.int64)]
        self.met[place[place < len(self.known)]] += 1
        return out


def slices(data: np.ndarray, start: np.ndarray) -> pa.Array:
    """The bytes cut at ``start``, without copying them."""
    offset = np.r_[start, len(data)].astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(start), [None, pa.py_buffer(offset), pa.py_buffer(np.ascontiguousarray(data))])


def cut(data: np.ndarray, at: np.ndarray, splitter: scanning.Splitter, points: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Pieces of UTF-8 texts; the index of the first piece of each text; the first code point of each piece."""
    begins = np.flatnonzero((data & 0xC0) != 0x80)  # first byte of each character
    first = np.zeros(len(points) + 1, bool)
    first[np.searchsorted(begins, at)] = True
    start = np.flatnonzero(splitter.piece_starts(scanning.symbols(points, first[:-1])))
    return slices(data, begins[start]), np.searchsorted(begins[start], at), points[start]


class BytePairs:
    """Byte-level BPE by a table of ranks: the pair whose joined bytes rank lowest merges first."""

    def __init__(self, ranks: bytes):
        vocabulary = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, ranks.splitlines())}
        size = max(vocabulary.values()) + 1
        self.ids = np.array([vocabulary[bytes([b])] for b in range(256)], np.int64)
        pairs = sorted((vocabulary[w[:k]] << 32 | vocabulary[w[k:]], r) for w, r in vocabulary.items()
                       for k in range(1, len(w)) if w[:k] in vocabulary and w[k:] in vocabulary)
        self.pairs, self.merged = (np.array(x, np.int64) for x in zip(*pairs, strict=True))
        words = [b""] * size
        for word, rank in vocabulary.items():
            words[rank] = word
        self.bytes = np.frombuffer(b"".join(words), np.uint8)
        self.at = np.r_[0, np.cumsum([len(w) for w in words])]
        self.pieces = Pieces(self.merge)

    def joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The id (and rank) of each pair's joined bytes; NONE if they are no token."""
        key = left << 32 | right
        k = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[k] == key, self.merged[k], NONE)

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the pieces one after another, and how many each has.  All pieces take one merge per pass, those without a pair left drop out."""
        size = np.fromiter(map(len, pieces), np.int64, len(pieces))
        long = np.flatnonzero(size > CACHED_BYTES)
        short = [b"" if len(p) > CACHED_BYTES else p for p in pieces] if len(long) else pieces
        size[long] = 0
        token, word = self.ids[np.frombuffer(b"".join(short), np.uint8)], np.repeat(np.arange(len(pieces)), size)
        rank = np.full(len(token), NONE)
        if len(token):
            rank[:-1] = np.where(word[1:] == word[:-1], self.joined(token[:-1], token[1:]), NONE)
        out = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        while len(token):
            start = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            best = np.repeat(np.minimum.reduceat(rank, start), np.diff(np.r_[start, len(word)]))
            if (done := best == NONE).any():
                out.append((word[done], token[done]))
                token, word, rank, best = (x[~done] for x in (token, word, rank, best))
            at = np.flatnonzero(rank == best)
            at = at[np.r_[True, word[at[1:]] != word[at[:-1]]]] if len(at) else at
            token[at] = best[at]
            after = np.minimum(at + 2, len(token) - 1)
            inside = (at + 2 < len(token)) & (word[after] == word[at])
            rank[at] = np.where(inside, self.joined(token[at], token[after]), NONE)
            before = at[(at > 0) & (word[at - 1] == word[at])]
            rank[before - 1] = self.joined(token[before - 1], token[before])
            keep = np.ones(len(token), bool)
            keep[at + 1] = False
            token, word, rank = token[keep], word[keep], rank[keep]
        word, token = (np.concatenate(x) for x in zip(*out, strict=True))
        for k in long:
            ids = self.merge_long(pieces[k])
            word, token = np.r_[word, np.full(len(ids), k)], np.r_[token, ids]
        return token[np.argsort(word, kind="stable")].astype(np.uint32), np.bincount(word, minlength=len(pieces))

    def merge_long(self, piece: bytes) -> np.ndarray:
        """The same for one long piece, with a heap of pairs instead of a pass per merge."""
        token = self.ids[np.frombuffer(piece, np.uint8)]
        heap = [(int(r), k, k + 1) for k, r in enumerate(self.joined(token[:-1], token[1:])) if r != NONE]
        heapq.heapify(heap)
        ids, n = token.tolist(), len(token)
        before, after, made = list(range(-1, n - 1)), list(range(1, n + 1)), {}
        lookup = dict(zip(self.pairs.tolist(), self.merged.tolist(), strict=True)) if heap else {}
        while heap:
            rank, a, b = heapq.heappop(heap)
            if ids[a] < 0 or after[a] != b or lookup.get(ids[a] << 32 | ids[b]) != rank:
                continue
            ids[a], ids[b], after[a] = rank, -1, after[b]
            if after[a] < n:
                before[after[a]] = a
            for x, y in ((before[a], a), (a, after[a])):
                if x >= 0 and y < n and (r := lookup.get(ids[x] << 32 | ids[y])) is not None:
                    heapq.heappush(heap, (r, x, y))
        return np.array([i for i in ids if i >= 0], np.uint32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts (null: none), and where those of each text begin."""
        data, at = utf8(texts)
        points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        pieces, first, _ = cut(data, at, scanning.BLANK_JOINS_NEXT, points)
        ids, begin = self.pieces(pieces)
        return ids, begin[first]

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of the ids one after another, and where those of each id begin."""
        return take_runs(self.bytes, self.at, ids.astype(np.int64))


@lru_cache(maxsize=1)
def _simple() -> tuple[np.ndarray, np.ndarray]:
    """The lower case of every code point; whether a text with it may change under NFC or grow in lower case."""
    low, odd = np.arange(0x110000, dtype=np.uint32), np.zeros(0x110000, bool)
    for c in range(0x110000):
        text = chr(c)
        small, kind = text.lower(), unicodedata.category(text)
        odd[c] = len(small) != 1 or kind[0] == "M" or kind == "Cn" or not unicodedata.is_normalized("NFC", text)
        if not odd[c]:
            low[c] = ord(small)
    odd[0x1160:0x1200] = odd[0xD7B0:0xD800] = True  # parts of Hangul syllables
    return low, odd


class WordPieces:
    """Ids by a tokenizer of the tokenizers library that lower-cases texts and drops white space.

    Its model encodes each distinct piece; words that its normaliser would recompose go to it whole.
    """

    def __init__(self, definition: bytes):
        from tokenizers import Tokenizer

        self.whole = Tokenizer.from_str(definition.decode())
        self.whole.encode_special_tokens = True
        visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        hidden = [b for b in range(256) if b not in visible]
        self.signs = {b: chr(b) for b in visible} | {b: chr(256 + k) for k, b in enumerate(hidden)}
        self.pieces, self.strange = Pieces(self.model), Pieces(self.recompose)

    def model(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the pieces one after another, and how many each has."""
        tokenize = self.whole.model.tokenize
        ids = [[t.id for t in tokenize(p.decode("latin-1").translate(self.signs))] for p in pieces]
        return np.array([i for x in ids for i in x], np.uint32), np.array([len(x) for x in ids], np.int64)

    def recompose(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The same for whole words, with the tokenizer's own normaliser."""
        ids = [self.whole.encode(w.decode(), add_special_tokens=False).ids for w in words]
        return np.array([i for x in ids for i in x], np.uint32), np.array([len(x) for x in ids], np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts (null: none), and where those of each text begin.

        No token spans white space, so each distinct word, with the white space after it, is encoded by itself.
        """
        data, at = utf8(texts)
        start = ~SPACE[data]
        start[1:] &= SPACE[data[:-1]]
        start = np.r_[start, False]
        start[at] = True
        start = np.flatnonzero(start[:-1])
        words = slices(data, start).dictionary_encode()
        ids, begin = take_runs(*self.spell(words.dictionary), words.indices.to_numpy(zero_copy_only=False))
        return ids, begin[np.searchsorted(start, at)]

    def spell(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words one after another, and where those of each word begin."""
        low, odd = _simple()
        data, at = utf8(words)
        points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        chars = np.r_[0, np.cumsum((data & 0xC0) != 0x80)][at]
        strange = np.unique(np.searchsorted(chars, np.flatnonzero(odd[points]), side="right") - 1)
        points = low[points]
        data = np.frombuffer(points.tobytes().decode("utf-32-le").encode(), np.uint8)
        at = np.r_[np.flatnonzero((data & 0xC0) != 0x80), len(data)][chars]
        pieces, first, opening = cut(data, at, scanning.BLANK_DIVIDES, points)
        inked = scanning.classes()[opening] != scanning.INNER_SPACE
        ids, begin = self.pieces(pieces.filter(pa.array(inked)))
        begin = begin[np.r_[0, np.cumsum(inked)][first]]
        if len(strange):
            more, after = self.strange(words.take(pa.array(strange)))
            run = np.arange(len(words))
            run[strange] = len(words) + np.arange(len(strange))
            ids, begin = take_runs(np.concatenate([ids, more]), np.r_[begin, len(ids) + after[1:]], run)
        return ids, begin


@lru_cache(maxsize=2)
def encoder(kind: type, definition: bytes):
    """The encoder of this worker process; its cache of pieces lasts from task to task."""
    return kind(definition)


def map_texts(docs: DataFrame, keep: Sequence[str], text: str, fields: Sequence[T.StructField],
              run: Callable[[pa.Array], Sequence[pa.Array]]) -> DataFrame:
    """The ``keep`` columns, and ``fields`` computed from the texts block by block in Arrow."""
    source = docs.select(*keep, F.col(text).alias("__text"))
    schema = T.StructType([*source.schema.fields[:-1], *fields])

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "__text"):
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *run(part.columns[-1])], schema.names)

    return source.mapInArrow(parts, schema)
