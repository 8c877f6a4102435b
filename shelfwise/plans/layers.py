"""Bronze and silver transforms, one generic function each, driven by the feed contracts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.contracts import FEEDS, Feed
from shelfwise.functions.parsing import parse_as, utc_date
from shelfwise.operators.merge import first_landed_rows


def _feed(feed: str | Feed) -> Feed:
    return feed if isinstance(feed, Feed) else FEEDS[feed]


def with_ingestion_date(raw: DataFrame, feed: str | Feed) -> DataFrame:
    """Stamp ``_ingestion_date``: the UTC date of arrival, standing in for the load clock."""
    f = _feed(feed)
    return raw.withColumn("_ingestion_date", utc_date(f.arrival))


def bronze(raw: DataFrame, feed: str | Feed) -> DataFrame:
    """Insert-only bronze rows of a batch of landed files, with the audit date.

    Every kept row is unchanged text; only ``_ingestion_date`` is added.  See
    :func:`shelfwise.operators.merge.first_landed_rows` for the keep rule.
    """
    f = _feed(feed)
    kept = first_landed_rows(raw.select(*f.raw_columns), f.key, f.file, f.arrival)
    return with_ingestion_date(kept, f).select(*f.bronze_columns)


def silver(bronze_rows: DataFrame, feed: str | Feed) -> DataFrame:
    """Clean bronze rows: required-field filter on raw text, code normalisation, typing.

    Rows are not deduplicated.  Text that fails to parse becomes null and the row stays.
    """
    f = _feed(feed)
    kept = bronze_rows
    for c in f.required:
        kept = kept.where(F.col(c).isNotNull())
    exprs = []
    for c in f.silver_columns:
        col = F.col(c)
        if c in f.lower:
            col = F.lower(F.trim(col))
        elif c in f.upper:
            col = F.upper(F.trim(col))
        if c in f.types:
            col = parse_as(col, f.types[c])
        exprs.append(col.alias(c))
    return kept.select(*exprs)


def clean_all_rows(raw: DataFrame, feed: str | Feed) -> DataFrame:
    """Silver cleaning applied to every raw row (no insert-only merge), keeping audit columns.

    History builders use this: they need every dated extract, not just first loads.
    """
    f = _feed(feed)
    return silver(with_ingestion_date(raw.select(*f.raw_columns), f), f)


def add_audit_columns(df: DataFrame, now: datetime, column: str = "_updated_at") -> DataFrame:
    """Stamp the time a layer was written, from a clock passed in (so reruns can be reproduced)."""
    return df.withColumn(column, F.lit(now).cast("timestamp"))
