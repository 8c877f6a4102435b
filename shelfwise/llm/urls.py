"""Allow and block lists over URLs, as large as need be.

A list entry names a host and the start of a path, such as ``example.com/en/``, and covers the
host's subdomains.  Every URL has a few canonical addresses that an entry could name.  A blocked
Bloom filter (one 64-bit word per key) of the listed ones drops nearly all others; a join on the
address itself then removes the false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Words of the filter: at most this many rows are broadcast, however long the list is.
FILTER_WORDS = 1 << 16

#: What the pages table is judged by: (entry, verdict).
PAGE_RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block"))


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty if the URL is null or has no ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring(__url, instr(__url, '://') + 3)")).otherwise("")
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def _word(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(FILTER_WORDS))


def _bits(key: Column) -> Column:
    """Four of the 64 bits of the key's word."""
    out = F.lit(0).cast("long")
    for k in range(4):
        out = out.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.xxhash64(key, F.lit(k)), F.lit(64)).cast("int")))
    return out


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """The rows of ``pages`` with host, path, rule and verdict.

    ``rules`` has ``entry`` and ``verdict``.  The longest entry that fits a URL decides; of equally long
    ones that with the longer host, of repeated ones ``allow``.  Without a rule the verdict is ``allow``.
    New columns replace columns of the same name; rows that repeat or have nulls stay.
    """
    pages = pages.select(*(c for c in pages.columns if c not in ("host", "path", "rule", "verdict")), F.col(url).alias("__url"))
    host, path = url_parts(F.col("__url"))
    pages = pages.withColumns({"host": host, "path": path}).drop("__url")
    rules = rules.where("entry is not null").groupBy("entry").agg(F.min("verdict").alias("verdict"))
    words = (rules.select(_word(F.col("entry")).alias("word"), _bits(F.col("entry")).alias("bits"))
             .groupBy("word").agg(F.bit_or("bits").alias("listed")))
    # Path lengths that entries have: at most as many as a URL has characters.
    lengths = rules.agg(F.sort_array(F.collect_set(F.length("entry") - F.instr("entry", "/") + 1)).alias("lengths"))
    addresses = pages.select("host", "path").distinct().crossJoin(F.broadcast(lengths))
    labels = F.split("host", r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    starts = F.transform(F.filter("lengths", lambda n: n <= F.length("path")), lambda n: F.col("path").substr(F.lit(1), n))
    keys = (addresses.select("host", "path", F.explode(hosts).alias("suffix"), starts.alias("starts"))
            .select("host", "path", "suffix", F.explode("starts").alias("start"))
            .select("host", "path", F.concat("suffix", "start").alias("entry"), F.length("suffix").alias("suffix")))
    possible = (keys.join(F.broadcast(words), _word(F.col("entry")) == F.col("word"))
                .where(_bits(F.col("entry")).bitwiseAND(F.col("listed")) == _bits(F.col("entry"))))
    found = (possible.join(rules, "entry").groupBy("host", "path")
             .agg(F.max_by(F.struct("entry", "verdict"), F.struct(F.length("entry"), "suffix")).alias("__best")))
    return (pages.join(found, ["host", "path"], "left")
            .select(*pages.columns, F.col("__best.entry").alias("rule"), F.coalesce("__best.verdict", F.lit("allow")).alias("verdict")))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Judge the URL of every page by PAGE_RULES."""
    rules = spark.createDataFrame(list(PAGE_RULES), "entry string, verdict string")
    return judge_urls(spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url"), rules).select("page_id", "host", "path", "rule", "verdict")
