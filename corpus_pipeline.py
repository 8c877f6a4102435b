"""From raw documents to packed training sequences.

Each stage works on all that the one before it kept, written as Parquet in between.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.language import UNKNOWN, predict, train
from shelfwise.llm.packing import pack_documents
from shelfwise.llm.quality import judge
from shelfwise.llm.similarity import similar_groups
from shelfwise.sources.workspace import new_run_folder

#: A text whose best language gets less than this is in none of the languages learned.
LEAST_SCORE = 0.35
#: Text that Spark hands to a Python worker at once, so that long documents don't add up.
BATCH_BYTES = 4 << 20


def _read_in_small_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def _keep(docs: DataFrame, judged: Callable[[DataFrame, str], DataFrame], kept: Column) -> DataFrame:
    """The rows that a judgement keeps; the documents' columns are renamed meanwhile, so that none can clash."""
    names = {c: f"__{k}" for k, c in enumerate(docs.columns)}
    out = judged(docs.toDF(*names.values()), names["text"]).where(kept)
    return out.select(*(F.col(new).alias(c) for c, new in names.items()))


def good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that break a quality rule."""
    _read_in_small_batches(spark)
    return _keep(docs, lambda rows, text: judge(rows, text=text), F.col("kept"))


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents in none of the languages that the labelled ones are in."""
    _read_in_small_batches(spark)
    network = train(docs)
    return _keep(docs, lambda rows, text: predict(rows, network, text=text), (F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_SCORE))


def one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the least doc_id of each group of near copies; documents without an id stay."""
    _read_in_small_batches(spark)
    folder = new_run_folder(spark, "copies")
    similar_groups(docs).where("component_id < doc_id").select("doc_id").distinct().write.parquet(folder)
    return docs.join(spark.read.schema("doc_id long").parquet(folder), "doc_id", "left_anti").select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    _read_in_small_batches(spark)
    return pack_documents(docs)


STAGES = [("quality rules", good_quality), ("language", known_language), ("near duplicates", one_of_each), ("packing", packed)]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Take the documents table through all stages."""
    folder = new_run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
