"""Conversations as token ids for training, assembled from separately encoded parts.

A turn is START role SEPARATOR text END, where the capitals are reserved ids outside the
vocabulary.  Texts are encoded by themselves, so nothing that a text says becomes a reserved
id.  In the readable form, ``<|`` inside a role or text is escaped with a backslash, which
reading removes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.llm.tokens import BytePairs, binary, encoder, map_texts

START, SEPARATOR, END = 50257, 50258, 50259
SIGNS = {START: "<|im_start|>", SEPARATOR: "<|im_sep|>", END: "<|im_end|>"}


def _escaped(column: str):
    return F.regexp_replace(F.coalesce(F.col(column), F.lit("")), r"<(\\*)\|", r"<\\$1|")


def _plain(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def format_chats(turns: DataFrame, ranks: bytes, trained: Sequence[str] = ("assistant",)) -> DataFrame:
    """One row per conv_id: ids (packed unsigned 32-bit), loss (a byte per id: 1 where a trained role speaks) and formatted.

    Turns are ordered by ``turn``, then role and text; repeated turns stay.  A null role or text is empty,
    and turns without a conv_id form one conversation.  A conversation is one value and has to fit into a task.
    """
    shared = turns.sparkSession.sparkContext.broadcast(ranks)

    def encode(texts: pa.Array) -> list[pa.Array]:
        return [binary(*encoder(BytePairs, shared.value).encode(texts))]

    source = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).isin(*trained).alias("trained"), _escaped("role").alias("role"), _escaped("text").alias("text"))
    for part in ("role", "text"):
        source = map_texts(source, source.columns, part, [T.StructField(f"{part}_ids", T.BinaryType())], encode)
    grouped = source.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text", "trained", "role_ids", "text_ids"))).alias("turns"))

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, loss = [], []
            for turns in batch["turns"].to_pylist():
                parts, edges = [], []
                at = 0
                for turn in turns:
                    role, text = (np.frombuffer(turn[k], np.uint32) for k in ("role_ids", "text_ids"))
                    parts += [[START], role, [SEPARATOR], text, [END]]
                    begin = at + len(role) + 2
                    edges.append((begin, begin + len(text), turn["trained"]))
                    at = begin + len(text) + 1
                change = np.zeros(at + 1, np.int8)  # +1 where a trained text begins, -1 after it
                for begin, end, trained_ in edges:
                    if trained_:
                        change[begin] += 1
                        change[end] -= 1
                ids.append(np.concatenate(parts).astype(np.uint32).tobytes())
                loss.append(np.cumsum(change[:-1]).astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_arrays([batch["conv_id"], pa.array(ids, pa.binary()), pa.array(loss, pa.binary()), batch["formatted"]],
                                             ["conv_id", "ids", "loss", "formatted"])

    formatted = F.array_join(F.transform("turns", lambda t: F.concat(
        F.lit(SIGNS[START]), t["role"], F.lit(SIGNS[SEPARATOR]), t["text"], F.lit(SIGNS[END]))), "")
    schema = T.StructType([grouped.schema["conv_id"], T.StructField("ids", T.BinaryType()), T.StructField("loss", T.BinaryType()),
                           T.StructField("formatted", T.StringType())])
    return grouped.select("conv_id", "turns", formatted.alias("formatted")).mapInArrow(assemble, schema)


def read_chats(chats: DataFrame, ranks: bytes) -> DataFrame:
    """What the ids say: conv_id, turns (role, text), loss_text (all text that is trained on) and formatted."""
    shared = chats.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = encoder(BytePairs, shared.value)

            def text(ids: np.ndarray) -> str:
                return _plain(pairs.decode(ids)[0].tobytes().decode())

            turns, trained = [], []
            for row_ids, row_loss in zip(batch["ids"].to_pylist(), batch["loss"].to_pylist(), strict=True):
                ids, loss = np.frombuffer(row_ids, np.uint32), np.frombuffer(row_loss, np.uint8)
                marks = [np.flatnonzero(ids == sign) for sign in (START, SEPARATOR, END)]
                turns.append([{"role": text(ids[a + 1:b]), "text": text(ids[b + 1:c])} for a, b, c in zip(*marks, strict=True)])
                edge = np.flatnonzero(np.diff(np.r_[0, loss, 0].astype(np.int8)))
                trained.append("".join(text(ids[a:b]) for a, b in edge.reshape(-1, 2)))
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], pa.array(turns, pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))), pa.array(trained, pa.string()), batch["formatted"]],
                ["conv_id", "turns", "loss_text", "formatted"])

    schema = f"conv_id {chats.schema['conv_id'].dataType.simpleString()}, turns array<struct<role:string,text:string>>, loss_text string, formatted string"
    return chats.select("conv_id", "ids", "loss", "formatted").mapInArrow(run, schema)


def chat_digests(turns: DataFrame, ranks: bytes) -> DataFrame:
    """Format conversations, read them back, and describe what was read."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_chats(format_chats(turns, ranks), ranks).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
