"""Reading the corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A word of a document: a run of characters other than the space and U+0009 to U+000D.
WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def bound_batches(size: str = "4m") -> None:
    """Let the batches that Spark sends to Python hold about ``size`` bytes, unless the session sets a bound.

    Spark counts rows only by default, and 10,000 long texts are too much for a small executor.
    """
    spark = SparkSession.active()
    if spark.conf.get(BATCH_BYTES, None) is None:
        spark.conf.set(BATCH_BYTES, size)


def fold(key: str = "doc_id", folds: int = 4) -> F.Column:
    """Fixed pseudo-random fold of a row: CRC-32 of its key written as text, modulo ``folds``."""
    return F.crc32(F.col(key).cast("string")) % folds


def word_count(text: str = "text") -> F.Column:
    """Number of words of a text; 0 where it is null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
