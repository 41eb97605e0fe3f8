"""What a stream has to remember of earlier micro-batches, kept as Parquet tables beside its progress.

Every micro-batch stores its own rows under its number. One that is repeated after a stop
replaces them, so none is lost or counted twice. Writing and scanning columns costs
far less per row than a state store with an entry for each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def remembered(spark: SparkSession, rows: DataFrame, folder: str, batch_id: int) -> DataFrame:
    """``rows`` of the micro-batch ``batch_id``, stored under ``folder`` and read from there."""
    path = f"{folder}/batch={batch_id}"
    rows.write.mode("overwrite").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def earlier(rows: DataFrame, folder: str, batch_id: int, *keys: str) -> DataFrame:
    """Rows that micro-batches before ``batch_id`` stored under ``folder`` and that share their ``keys`` with one of ``rows``."""
    stored = rows.sparkSession.read.parquet(folder).where(F.col("batch") < batch_id).select(*rows.columns)
    wanted = rows.select(*[F.col(k).alias(f"_{k}") for k in keys])
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    return stored.join(wanted, same, "left_semi")
