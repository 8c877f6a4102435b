"""Byte-level BPE: whole texts to token ids and back.

A scan over code-point classes finds the pieces of each text (``scanning``), pairs of bytes
are merged once for each distinct piece (``tokens``), and every token keeps the byte at which
it ends, so that a part of a document can be decoded without the rest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.llm.tokens import BytePairs, binary, encoder, map_texts, tokenizer_file


def read_ranks(path: str) -> bytes:
    """A rank file (base64 token, rank), read by the driver; tasks get its contents, under a megabyte."""
    with open(path, "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, ranks: bytes, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id``; ``ids``: the text's token ids; ``ends``: the byte after each token.

    Both are packed little-endian unsigned 32-bit integers.  A null or empty text has no ids.
    Rows stay as they are, repeated or null ids too; other columns are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(texts: pa.Array) -> list[pa.Array]:
        pairs = encoder(BytePairs, shared.value)
        ids, at = pairs.encode(texts)
        end = np.r_[0, np.cumsum(np.diff(pairs.at)[ids])]
        ends = end[1:] - np.repeat(end[at[:-1]], np.diff(at))
        return [binary(ids, at), binary(ends.astype(np.uint32), at)]

    return map_texts(docs, [id], text, [T.StructField("ids", T.BinaryType()), T.StructField("ends", T.BinaryType())], run)


def decode_texts(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """The rows of ``encode_texts`` with ``decoded``: the bytes that their ids stand for (null ids: none).

    A column ``decoded`` that was there is replaced.
    """
    encoded = encoded.drop("decoded")
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def run(column: pa.Array) -> list[pa.Array]:
        column = column.fill_null(b"")
        ids = np.frombuffer(b"".join(column.to_pylist()), np.uint32)
        size = np.array(pc.binary_length(column), np.int64) // 4
        data, begin = encoder(BytePairs, shared.value).decode(ids)
        return [binary(data, begin[np.r_[0, np.cumsum(size)]])]

    return map_texts(encoded, encoded.columns, "ids", [T.StructField("decoded", T.BinaryType())], run)


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document with the multilingual vocabulary and decode it again; digests of both directions."""
    ranks = read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    encoded = encode_texts(spark.read.parquet(f"{root}/documents.parquet"), ranks).drop("ends")
    return decode_texts(encoded, ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
