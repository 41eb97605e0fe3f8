"""Session-level helpers: broadcast size checks and shared output folders."""

from __future__ import annotations

import hashlib
import math
import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A dimension table is broadcast only when it has at most this many rows.
BROADCAST_MAX_ROWS = 1_000_000
#: So many stored values can be sorted and grouped within one task's memory.
PARTITION_ROWS = 500_000
#: A task reads at most this much of a stored table whose rows are all shuffled: some 4 million values.
READ_BYTES = 16 * 2**20
READ_SETTING = "spark.sql.files.maxPartitionBytes"


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for a broadcast join if it is proven to hold at most ``max_rows`` rows.

    The check runs ``limit(max_rows + 1).count()``, which stops reading early on
    large inputs. Beyond the bound the join is left to the planner (sort-merge
    join, or a runtime broadcast chosen by adaptive execution).
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def together(df: DataFrame, *keys: str, rows: int = PARTITION_ROWS, count: DataFrame | None = None) -> DataFrame:
    """``df`` with equal ``keys`` in one partition, and about ``rows`` rows in each.

    Stored values compress so well that partitions merged by their shuffled bytes hold millions of rows, which
    later sorts would spill. So the number of partitions follows the number of rows, which Parquet files state.
    ``count`` is the stored table to count if ``df`` is worked out from it.
    """
    wanted = math.ceil((df if count is None else count).count() / rows)
    return df.repartition(max(wanted, df.sparkSession.sparkContext.defaultParallelism), *keys) if wanted > 1 else df.repartition(*keys)


def in_ranges(df: DataFrame, *keys: str, rows: int = PARTITION_ROWS) -> DataFrame:
    """``df`` in the order of ``keys`` from partition to partition, equal keys in one, and about ``rows`` rows in each."""
    return df.repartitionByRange(max(math.ceil(df.count() / rows), 1), *keys)


@contextmanager
def short_reads(spark: SparkSession, most: int = READ_BYTES) -> Iterator[None]:
    """Tasks started here read at most ``most`` bytes of a file each.

    Stored values take a few bytes each, but more than ten times that in the memory of the task that shuffles them. With
    Spark's usual 128 MB a task, they would be spilled. The setting counts when a step runs, not when it is described.
    """
    before = spark.conf.get(READ_SETTING)
    spark.conf.set(READ_SETTING, min(most, spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(before)))
    try:
        yield
    finally:
        spark.conf.set(READ_SETTING, before)


def _file_status(spark: SparkSession, path: str):
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return files.getFileStatus(place) if files.exists(place) else None


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, in whichever store Spark reads it from."""
    return _file_status(spark, path) is not None


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, in whichever store Spark reads it from."""
    status = _file_status(spark, path)
    return status is not None and status.isDirectory()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set with ``setCheckpointDir``).

    When the session names none (local tests), a folder under the system
    temporary directory is set; on a cluster the setting must be given.
    """
    root = (spark.conf.get("spark.checkpoint.dir", None)
            or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
            or spark.sparkContext.getCheckpointDir())
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    root = os.path.join(os.environ.get("TMPDIR", "/tmp"), f"pluvio-checkpoints-{uuid.uuid4().hex[:8]}")
    spark.sparkContext.setCheckpointDir(root)
    return root


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """``df`` held in memory and on disk for the passes made inside; lost blocks are rebuilt from lineage."""
    held = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield held
    finally:
        held.unpersist()


def gathered(small: DataFrame) -> DataFrame:
    """A result of a few rows, such as one per year, computed now."""
    return small.sparkSession.createDataFrame(small.collect(), small.schema)


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder.

    Later steps read the stored rows, so a lost executor costs no recomputation
    and random or order-dependent steps are never evaluated twice.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def output_dir(spark: SparkSession, job: str, *key: str) -> str:
    """Folder for the tables a job writes.

    ``pluvio.output.dir`` names the root when set; otherwise the tables go
    under the shared checkpoint folder. ``key`` (for example the input folder)
    separates runs over different inputs.
    """
    root = spark.conf.get("pluvio.output.dir", None) or f"{checkpoint_root(spark)}/pluvio-output"
    suffix = ""
    if key:
        suffix = "-" + hashlib.sha1("|".join(key).encode()).hexdigest()[:12]
    return f"{root.rstrip('/')}/{job}{suffix}"
