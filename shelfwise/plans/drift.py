"""Fields of landed files that depart from the data contract."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.contracts import FEEDS
from shelfwise.functions.parsing import fails_to_parse, is_blank, utc_date
from shelfwise.sources.raw import read_table
from shelfwise.sources.workspace import as_table


def _contract(value: str) -> Column:
    """A map from feed to its contract's field names, or from 'feed.field' to the field's type."""
    if value == "fields":
        pairs = [(F.lit(f.name), F.array(*map(F.lit, f.payload))) for f in FEEDS.values()]
    else:
        pairs = [(F.lit(f"{f.name}.{c}"), F.lit(f.types.get(c, "string"))) for f in FEEDS.values() for c in f.payload]
    return F.create_map(*chain.from_iterable(pairs))


def schema_drift(records: DataFrame) -> DataFrame:
    """feed, landing_day, field, change, contract_type and files, from records of name/value fields.

    Per file, a field is ``added`` if the contract lacks it, ``missing`` if no record of the file
    carries it, and ``type_changed`` if most of its non-blank values do not parse as the contract's
    type.  Names compare without outer spaces and case; unknown feeds and unnamed fields are left out.
    Files are summed up field by field first, so a large file never has to fit into one task.
    """
    file = ["feed", "landing_day", "source_file"]
    fields = (records.where(F.col("feed").isin(*FEEDS)).withColumn("landing_day", utc_date("landed_at"))
              .select(*file, F.explode_outer("fields").alias("f"))
              .select(*file, F.nullif(F.lower(F.trim("f.name")), F.lit("")).alias("field"), F.col("f.value").alias("value"))
              .withColumn("contract_type", F.try_element_at(_contract("types"), F.concat_ws(".", "feed", "field"))))
    types = sorted({t for f in FEEDS.values() for t in f.types.values()})
    wrong = F.lit(False)
    for t in types:
        wrong = F.when(F.col("contract_type") == t, fails_to_parse("value", t)).otherwise(wrong)
    seen = fields.groupBy(*file, "field", "contract_type").agg(F.count_if(~is_blank("value")).alias("filled"), F.count_if(wrong).alias("wrong"))
    per_file = seen.groupBy(*file).agg(F.collect_list(F.when(F.col("field").isNotNull(), F.struct("field", "contract_type", "filled", "wrong"))).alias("seen"))
    lacking = F.array_except(F.element_at(_contract("fields"), F.col("feed")), F.col("seen.field"))
    changes = F.concat(
        F.transform(F.filter("seen", lambda s: s["contract_type"].isNull()), lambda s: F.struct(s["field"].alias("field"), F.lit("added").alias("change"))),
        F.transform(F.filter("seen", lambda s: 2 * s["wrong"] > s["filled"]), lambda s: F.struct(s["field"].alias("field"), F.lit("type_changed").alias("change"))),
        F.transform(lacking, lambda c: F.struct(c.alias("field"), F.lit("missing").alias("change"))))
    found = per_file.select(*file, F.inline(changes)).groupBy("feed", "landing_day", "field", "change").agg(F.count(F.lit(1)).alias("files"))
    return found.select("feed", "landing_day", "field", "change",
                        F.try_element_at(_contract("types"), F.concat_ws(".", "feed", "field")).alias("contract_type"), "files")


def feed_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """The drift report of all landed records, published as a table; it stops no load."""
    return as_table(schema_drift(read_table(spark, root, "landed_records")), "schema_drift")
