"""Dense surrogate keys without a single-partition window.

``row_number()`` over a window with no partition moves every row into one task.
Here members are range-partitioned by the natural key and sorted inside each
partition; each row's position inside its partition comes from
``monotonically_increasing_id`` and each partition's offset from a running sum of
the per-partition counts, a table with one row per partition.  The input is
materialised once, and the ranged data are checkpointed, so that the sampled range
bounds used for counting are the same ones used for numbering, and so that a lost
executor recomputes from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.sources.workspace import as_table, checkpointed

_ROW_BITS = 33  # monotonically_increasing_id keeps the partition id above bit 33
_ROW_MASK = (1 << _ROW_BITS) - 1


def _partitions_for(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(int(spark.conf.get("spark.sql.shuffle.partitions", "200")), 1)


def dense_keys(df: DataFrame, order_by: Sequence[str], name: str, start: int | str = 1,
               partitions: int | None = None) -> DataFrame:
    """Number the rows ``start, start+1, ...`` in ascending order of ``order_by``.

    Strings order by their UTF-8 bytes.  ``order_by`` should identify a row; if it
    does not, ties are numbered in an arbitrary but consistent order.  ``start`` may
    be a column name holding the first key (the same value on every row).
    """
    n = partitions or _partitions_for(df)
    # Range partitioning first samples its input in a job of its own; materialising the
    # input keeps that sample from recomputing everything upstream a second time.
    members = checkpointed(df)
    ranged = checkpointed(
        members.repartitionByRange(n, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("__mid", F.monotonically_increasing_id())
    )
    part = F.shiftright(F.col("__mid"), _ROW_BITS)
    counts = ranged.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__n"))
    # One row per partition: a bounded, tiny table, safe to broadcast.
    offsets = counts.select(
        "__part",
        (F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("__offset"),
    ).fillna(0, ["__offset"])
    base = F.col(start) if isinstance(start, str) else F.lit(start)
    keyed = ranged.join(F.broadcast(offsets), part == F.col("__part"))
    key = (base + F.col("__offset") + F.col("__mid").bitwiseAND(F.lit(_ROW_MASK))).cast("int")
    out_cols = [c for c in df.columns if c != name]
    out = keyed.select(key.alias(name), *out_cols)
    # As a table, the members have a size by which the optimizer chooses later joins.
    return as_table(out, "keys")
