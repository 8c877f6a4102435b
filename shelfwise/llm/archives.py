"""Web pages as WARC archives, and archives back as records.

Any page may contain text that looks like the start of a record.  A reader therefore treats
each occurrence of the magic line as a candidate, takes from its header where the next record
must begin, and follows these pointers from the start of the file.  Candidates off that chain
are payload, and are put back into it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.sources.workspace import new_run_folder

MAGIC, BREAK = "WARC/1.0\r\n", "\r\n\r\n"
#: Payloads shorter than this are always stored in full.
LEAST_REVISIT = 100


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write a record per page (page_id, url, html) to ``folder``.

    Of equal payloads, that of the smallest page_id is a ``response``; the others are a ``revisit`` without payload
    that names it.  A null html is an empty payload.
    """
    spark = pages.sparkSession
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "%0A").alias("url"), html.alias("html"),
                         F.sha2(html, 256).alias("digest"), F.octet_length(html).alias("bytes"))
    repeated = (pages.where(F.col("bytes") >= LEAST_REVISIT).groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
                .where("n > 1").drop("n"))
    repeated.write.parquet(f"{folder}-repeated")  # as a table, it has a size by which Spark can choose the join
    record = pages.join(spark.read.schema(repeated.schema).parquet(f"{folder}-repeated"), "digest", "left")
    again = F.coalesce((F.col("first") != F.col("page_id")) | F.col("page_id").isNull() & F.col("first").isNotNull(), F.lit(False))
    payload = F.when(again, F.lit("")).otherwise(F.col("html"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: "), F.col("bytes").cast("string"), F.lit(BREAK))

    def field(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))

    def page(column: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")), F.lit(">"))

    value = F.concat(
        F.lit(MAGIC), field("WARC-Type", F.when(again, "revisit").otherwise("response")), field("WARC-Record-ID", page("page_id")),
        field("WARC-Date", F.lit(date)), field("WARC-Target-URI", F.col("url")), field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        F.when(again, F.concat(field("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
                               field("WARC-Refers-To", page("first")))).otherwise(""),
        field("Content-Type", F.lit("application/http; msgtype=response")),
        F.lit("Content-Length: "), (F.octet_length("http") + F.octet_length("payload")).cast("string"), F.lit(BREAK), F.col("http"), F.col("payload"))
    record.withColumns({"http": http, "payload": payload}).select(value.alias("value")).write.option("lineSep", BREAK).text(folder)


def _header(name: str) -> Column:
    return F.regexp_extract("header", rf"(?im)^{name}: *([^\r\n]*)", 1)


def chain(candidates: pd.DataFrame) -> pd.DataFrame:
    """For the candidates of one file, what isn't a whole record by itself: its place and the record that it belongs to.

    ``bytes``: from after this magic to the next; ``needed``: what the header announces (-1: no header).
    ``record`` is null for bytes before the first record.
    """
    candidates = candidates.sort_values(["block", "place"])
    size = candidates["bytes"].to_numpy() + len(MAGIC)
    size[-1:] -= len(MAGIC)
    n, at = len(size), np.r_[0, np.cumsum(size)]
    goal = at[:-1] + candidates["needed"].to_numpy() + len(MAGIC)
    goal[goal == at[-1] + len(MAGIC)] = at[-1]
    following = np.minimum(np.searchsorted(at, goal), n)
    following[(candidates["needed"].to_numpy() < 0) | (at[following] != goal)] = n
    reached = np.zeros(n + 1, bool)
    reached[min(1, n)] = True  # what precedes the first magic is no record
    jump = np.r_[following, n]
    for _ in range(n.bit_length()):
        reached[jump[np.flatnonzero(reached)]] = True
        jump = jump[jump]
    reached = reached[:n]
    owner = np.maximum.accumulate(np.where(reached, np.arange(n), -1))
    whole = reached & (candidates["bytes"].to_numpy() == candidates["needed"].to_numpy())
    place = candidates["place"].to_numpy()
    return pd.DataFrame({"place": place[~whole], "record": pd.array(np.where(owner < 0, -1, place[owner])[~whole], "Int64").astype("Int64")})


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all archives in ``folder``: header and content (both text), in any order.

    Only sizes are grouped by file: a few bytes for each record of an archive.
    """
    header = F.substring_index("value", BREAK, 1)
    length = F.regexp_extract(header, r"(?im)^Content-Length: *(\d{1,15})\r?$", 1)
    needed = F.when((length != "") & F.col("value").contains(BREAK), F.octet_length(header) + length.cast("long") + 2 * len(BREAK)).otherwise(-1)
    scanned = (spark.read.option("lineSep", MAGIC).text(folder)
               .select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                       F.monotonically_increasing_id().alias("place"), F.octet_length("value").cast("long").alias("bytes"), needed.cast("long").alias("needed")))
    # Places depend on how Spark splits the files, which changes with the executors at hand: they are taken once and stored.
    stored = new_run_folder(spark, "pieces")
    scanned.write.option("compression", "zstd").parquet(stored)
    pieces = spark.read.schema(scanned.schema).parquet(stored)
    found = (pieces.select("file", "block", "place", "bytes", "needed")
             .groupBy("file").applyInPandas(lambda one: chain(one), "place long, record long"))
    exceptions = new_run_folder(spark, "archives")
    found.write.parquet(exceptions)
    odd = spark.read.schema("place long, record long").parquet(exceptions)
    whole = pieces.join(odd, "place", "left_anti").select("value")
    mended = (pieces.join(odd.where("record >= 0"), "place").groupBy("file", "record")
              .agg(F.sort_array(F.collect_list(F.struct("place", "value"))).alias("parts"))
              .select(F.array_join("parts.value", MAGIC).alias("value")))
    text = F.col("value")
    return whole.unionByName(mended).select(
        header.alias("header"), text.substr(F.length(header) + 1 + len(BREAK), F.length(text) - F.length(header) - 2 * len(BREAK)).alias("content"))


def archive_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages and describe each from the record that is read back."""
    folder = new_run_folder(spark, "archives")
    write_archives(spark.read.parquet(f"{root}/pages.parquet"), folder)
    records = read_archives(spark, folder)
    http = F.substring_index("content", BREAK, 1)
    payload = F.col("content").substr(F.length(http) + 1 + len(BREAK), F.length("content"))
    revisit = _header("WARC-Type") == "revisit"

    def page(name: str) -> Column:
        return F.regexp_extract(_header(name), r"<urn:page:(-?\d+)>", 1).try_cast("long")

    return records.select(
        page("WARC-Record-ID").alias("page_id"),
        F.when(revisit, F.regexp_extract(http, r"(?i)Content-Length: *(\d+)", 1).try_cast("long")).otherwise(F.octet_length(payload)).cast("long").alias("payload_bytes"),
        F.when(revisit, F.regexp_extract(_header("WARC-Payload-Digest"), r"sha256:(\w+)", 1)).otherwise(F.sha2(payload, 256)).alias("payload_digest"),
        _header("WARC-Type").alias("record_type"), F.when(revisit, page("WARC-Refers-To")).alias("refers_to"))
