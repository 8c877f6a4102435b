"""Where jobs write tables and state: the shared folder the session names in spark.checkpoint.dir."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: A lookup table of up to this many rows is sent whole to every executor, at 100 to 200 bytes of memory a row.
BROADCAST_ROWS = 500_000


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, read from the session."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that write tables need a shared folder")
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_root(spark)}/shelfwise/{job}/{uuid.uuid4().hex}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def _list(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p)]


def has_rows(spark: SparkSession, path: str) -> bool:
    """Whether a table has a data file.  A partitioned table that never had a row is a folder without any."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return False
    files = fs.listFiles(p, True)
    while files.hasNext():
        if files.next().getPath().getName().endswith(".parquet"):
            return True
    return False


def move_partitions(spark: SparkSession, written: str, folder: str, unnamed: str) -> None:
    """Move the files of ``written``, just written with one partition column, to ``<folder>/<value>/``.

    Files of a null value go to ``unnamed``.  The emptied folder is removed.
    """
    fs, source = _fs(spark, written)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    for part in fs.listStatus(source):
        _, found, value = part.getPath().getName().partition("=")
        if not found:
            continue
        target = path(f"{folder}/{unnamed if value == '__HIVE_DEFAULT_PARTITION__' else value}")
        fs.mkdirs(target)
        for file in fs.listStatus(part.getPath()):
            if not fs.rename(file.getPath(), path(target, file.getPath().getName())):
                raise OSError(f"could not move {file.getPath()} to {target}")
    fs.delete(source, True)


def new_version_path(path: str) -> str:
    """A fresh version folder of a rebuilt table: ``<path>/v=<increasing number>``."""
    return f"{path}/v={time.time_ns():020d}"


def current_version(spark: SparkSession, path: str) -> str | None:
    """The newest completely written version folder of a table (one holding _SUCCESS)."""
    for name in sorted((n for n in _list(spark, path) if n.startswith("v=")), reverse=True):
        if path_exists(spark, f"{path}/{name}/_SUCCESS"):
            return f"{path}/{name}"
    return None


def read_current(spark: SparkSession, path: str, schema: StructType | None = None):
    """Read the current version of a rebuilt table.

    Rebuilds write a new version folder and never remove the older ones, so a failed
    rebuild leaves the previous version current and readable.  With its ``schema``, a
    partitioned table without rows can be read too.
    """
    version = current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no complete version under {path}")
    return read_stored(spark, version, schema) if schema else spark.read.parquet(version)


def read_stored(spark: SparkSession, path: str, schema: StructType):
    """Read a table by its known schema, with the columns in that order, whether it has rows or not."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def write_marker(spark: SparkSession, folder: str, value: str) -> None:
    """Record a committed step as an empty file named ``value`` (existing markers stay)."""
    fs, p = _fs(spark, f"{folder}/{value}")
    if not fs.exists(p):
        fs.create(p, False).close()


def read_marker(spark: SparkSession, folder: str) -> str | None:
    """The greatest committed step recorded in ``folder``, or None."""
    names = [n for n in _list(spark, folder) if not n.startswith(".")]
    return max(names) if names else None


def checkpointed(df):
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    The folder is the one the session names; if the context was started before it was
    named, the context is pointed at it first.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_root(df.sparkSession))
    return df.checkpoint(eager=True)


def as_table(df, job: str):
    """Write ``df`` to a fresh folder and go on from the files, whose size the optimizer knows."""
    folder = new_run_folder(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def broadcast_if_small(df, rows: int):
    """Mark a lookup table of ``rows`` rows for broadcasting, unless it has too many for every executor to hold."""
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def as_lookup(df):
    """Write a table that many rows are looked up in; if it turns out small, those rows needn't be shuffled."""
    counted = Observation()
    stored = as_table(df.observe(counted, F.count(F.lit(1)).alias("rows")), "lookups")
    return broadcast_if_small(stored, counted.get["rows"])
