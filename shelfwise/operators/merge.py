"""Key-based merge operators: insert-only loads, latest-version selection, upserts.

All of them are expressed as aggregations and joins so that a hot key (one key
holding a large share of the rows) is reduced map-side before any shuffle, and the
join back is left to adaptive execution, which splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where a null key matches a null key.

    The right side's key columns are dropped from the result.
    """
    renamed = right.select(*[F.col(c).alias(f"__r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = [left[k].eqNullSafe(renamed[f"__r_{k}"]) for k in keys]
    out = left.join(renamed, cond, how)
    if how in ("left_anti", "left_semi", "anti", "semi", "leftanti", "leftsemi"):
        return out
    return out.drop(*[f"__r_{k}" for k in keys])


def first_landed_rows(df: DataFrame, keys: Sequence[str], file_col: str, arrival_col: str,
                      lookup: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Insert-only load semantics over a batch of landed files.

    Files load in order of their earliest arrival (ties by file name).  A row is kept
    when no earlier-loaded file holds a row with the same key; every row of the first
    file holding a key is kept, repeats in that file included.  Null keys match.

    Loading all files at once, file by file, or twice gives the same rows, because the
    rule only depends on the global file order.

    With ``lookup``, which stores a table and marks it for broadcasting if it is small, rows
    are looked up in two tables: the files with their arrival, and the keys that several
    files hold.  Large batches then need no shuffle of whole rows.  Without it nothing is
    computed until the result is used.
    """
    if lookup is None:
        # One pre-aggregate per (key, file) feeds both the file order and each key's first
        # file; it collapses repeats map-side, so a hot key or a huge file costs no more
        # than its distinct (key, file) pairs.
        per_key_file = df.groupBy(*keys, file_col).agg(F.min(arrival_col).alias("__kf"))
        files = per_key_file.groupBy(file_col).agg(F.min("__kf").alias("__file_first"))
        first = per_key_file.join(files, file_col).groupBy(*keys).agg(
            F.min(F.struct(F.col("__file_first"), F.col(file_col))).alias("__first"))
        kept = join_null_safe(df, first, keys).where(F.col(file_col) == F.col(f"__first.{file_col}"))
        return kept.select(*df.columns)
    files = lookup(df.groupBy(file_col).agg(F.min(arrival_col).alias("__file_first")))
    place = F.struct("__file_first", file_col)
    ends = df.select(*keys, file_col).join(files, file_col).groupBy(*keys).agg(
        F.min(place).alias("__first"), F.max(place).alias("__last"))
    # Only keys of several files can lose rows; most keys stay in one file.
    repeated = lookup(ends.where(F.col(f"__first.{file_col}") != F.col(f"__last.{file_col}"))
                      .select(*keys, F.col(f"__first.{file_col}").alias("__first_file")))
    kept = join_null_safe(df.where(F.col(file_col).isNotNull()), repeated, keys, "left").where(
        F.col("__first_file").isNull() | (F.col(file_col) == F.col("__first_file")))
    return kept.select(*df.columns)


def new_keys_only(batch: DataFrame, target_keys: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``batch`` whose key is not yet present in ``target_keys`` (null-safe; repeats there do no harm)."""
    return join_null_safe(batch, target_keys.select(*keys), keys, "left_anti")


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                   drop_null_keys: bool = False) -> DataFrame:
    """One row per key: the one greatest in ``order``.

    Rows equal in every column count once.  Remaining ties are broken by the other
    columns, so the result is deterministic.  The selection is one partial
    aggregation (max of a struct), so hot keys reduce map-side.
    """
    cols = df.columns
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    src = df
    if drop_null_keys:
        for k in keys:
            src = src.where(F.col(k).isNotNull())
    rest = [c for c in cols if c not in keys]
    packed = F.struct(*[o.alias(f"__o{i}") for i, o in enumerate(order_cols)],
                      F.struct(*rest).alias("__row"))
    best = src.groupBy(*keys).agg(F.max(packed).alias("__best"))
    return best.select(*keys, "__best.__row.*").select(*cols)


def earliest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per non-null key: the one least in ``order`` (ties by the other columns)."""
    cols = df.columns
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    rest = [c for c in cols if c not in keys]
    packed = F.struct(*[o.alias(f"__o{i}") for i, o in enumerate(order_cols)],
                      F.struct(*rest).alias("__row"))
    src = df
    for k in keys:
        src = src.where(F.col(k).isNotNull())
    best = src.groupBy(*keys).agg(F.min(packed).alias("__best"))
    return best.select(*keys, "__best.__row.*").select(*cols)


def first_copy_per_event(df: DataFrame, key: str = "event_id", arrival: str = "landed_at") -> DataFrame:
    """Each event once: its first-landed copy (ties by the remaining columns)."""
    return earliest_per_key(df, [key], [arrival])


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate (a global total, a maximum) to every row.

    The aggregate has exactly one row, so broadcasting it is bounded.
    """
    return df.join(F.broadcast(one_row), how="left_outer", on=F.lit(True))


def spread_null_key(key: str, row_id: str) -> Column:
    """A join probe for ``key`` under which null keys spread instead of piling up.

    Null keys never match in an equi-join, yet a shuffle join sends them all to one
    partition.  Each null becomes a value no real key has: a NUL character followed by
    a hash of the row's own id.  Non-null keys are unchanged.
    """
    marker = F.concat(F.lit("\u0000"), F.xxhash64(row_id).cast("string"))
    return F.when(F.col(key).isNull(), marker).otherwise(F.col(key))
