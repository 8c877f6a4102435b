"""Type-2 history and as-of lookups.

History is built from every dated extract, not from the insert-only bronze layer,
because bronze keeps only the first record of each key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.merge import spread_null_key


def scd2_versions(rows: DataFrame, key: str, tracked: Sequence[str], valid_col: str = "extract_date",
                  order: Sequence[str] = ("extract_date", "landed_at")) -> DataFrame:
    """Collapse dated records into half-open versions ``[valid_from, valid_to)``.

    Records are ordered per key by ``order``; a record opens a version when any
    tracked value differs from the previous record's (null equals null).  A version's
    ``valid_to`` is the next version's ``valid_from``; versions with an empty range
    are dropped and the rest numbered 1, 2, ... per key.

    Identical records (same key, order values and tracked values) are collapsed by a
    partial aggregation before the per-key window, so redelivered extracts do not
    inflate a key's window group.
    """
    order = list(order)
    distinct = rows.groupBy(key, *order, *tracked).agg(F.lit(1).alias("__one")).drop("__one")
    by_key = Window.partitionBy(key).orderBy(*order, *tracked)
    prev = F.struct(*[F.lag(c).over(by_key).alias(c) for c in tracked])
    cur = F.struct(*[F.col(c) for c in tracked])
    first = F.row_number().over(by_key) == 1
    marked = distinct.withColumn("__opens", first | ~prev.eqNullSafe(cur))
    opens = marked.where("__opens").select(key, F.col(valid_col).alias("valid_from"), *order, *tracked)
    nxt = Window.partitionBy(key).orderBy(*order)
    versions = opens.withColumn("valid_to", F.lead("valid_from").over(nxt))
    kept = versions.where(F.col("valid_to").isNull() | (F.col("valid_to") != F.col("valid_from")))
    numbered = kept.withColumn("version", F.row_number().over(Window.partitionBy(key).orderBy(*order)).cast("int"))
    return numbered.select(key, "version", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"),
                           *tracked)


def lookup_as_of(facts: DataFrame, versions: DataFrame, key: str, day_col: str,
                 take: Sequence[str], row_id: str) -> DataFrame:
    """Attach the version valid on each fact's day: ``valid_from <= day < valid_to``.

    An equi-join on the key with a range condition; a key has few versions, so each
    fact row meets few candidates.  Ranges never overlap, so no fact row repeats.
    ``row_id`` is the facts' own id, which spreads rows without a key.
    """
    v = versions.select(F.col(key).alias("__vkey"), "valid_from", "valid_to", *take)
    keyed = facts.withColumn("__probe", spread_null_key(key, row_id))
    cond = (
        (keyed["__probe"] == v["__vkey"]) & (v["valid_from"] <= keyed[day_col])
        & (v["valid_to"].isNull() | (keyed[day_col] < v["valid_to"]))
    )
    return keyed.join(v, cond, "left").drop("__probe", "__vkey", "valid_from", "valid_to")
