"""Whitening of embeddings by polarisation covariance.

The covariance of two dimensions follows from variances alone:
``2 cov(a, b) = var(a + b) - var(a) - var(b)``. So Spark sums one kind of number, the
squares of centred values, for every dimension and for the sum of every pair of
dimensions. Vectors are integers, so all sums are exact: no order of rows and no
number of partitions changes them, and nothing cancels. What reaches the driver are
``width * (width + 1) / 2`` sums, however many vectors there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.llm.tables import bound_batches, table
from pluvio.llm.vectors import matrix, padded, scaled, usable
from pluvio.session import settled

SCALE = 256
COMPONENTS = 4
#: A component with less than this share of the variance has none: what it shows is rounding.
LEAST_SHARE = 1e-12


def exact_sums(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray]) -> list[int]:
    """Integers that ``measure`` gives for an array of vectors, added up over all of them."""
    bound_batches()

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = measure(matrix(batch.column(0))).astype(object)
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_pydict({"k": pa.array(range(len(total)), pa.int32()), "v": pa.array([Decimal(int(v)) for v in total], pa.decimal128(38))})

    sums = vectors.select("values").mapInArrow(partial, "k int, v decimal(38,0)").groupBy("k").agg(F.sum("v").alias("v")).collect()
    return [int(r["v"]) for r in sorted(sums, key=lambda r: r["k"])]


def _wide(x: np.ndarray, bits: int) -> np.ndarray:
    """``x`` as Python integers where squares and sums of larger values than ``bits`` bits could overflow."""
    return x.astype(object) if x.size and max(abs(int(x.min())), abs(int(x.max()))) >> bits else x


@dataclass
class Whitening:
    """Mean and leading components of ``n`` different vectors."""

    n: int
    sums: list[int]
    components: np.ndarray  # (width, components)
    variances: np.ndarray  # of the components, falling
    total: float  # variance over all dimensions

    @classmethod
    def fit(cls, vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
        """Fit on the integer vectors ``values``, all of one length; None if there are none or they have no dimension."""
        n, *sums = exact_sums(vectors, lambda x: np.concatenate([[len(x)], _wide(x, 40).sum(axis=0)])) or [0]
        if not sums:
            return None
        centre = np.array([round(s / n) for s in sums])  # the nearest integer; what it leaves is corrected below
        first, second = np.triu_indices(len(sums), 1)

        def squares(x: np.ndarray) -> np.ndarray:
            y = _wide(x - centre, 22)
            pairs = [((y[:, i : i + 1] + y[:, i + 1 :]) ** 2).sum(axis=0) for i in range(len(sums) - 1)]
            return np.concatenate([(y * y).sum(axis=0), *pairs])

        found = exact_sums(vectors, squares)
        rest = [s - n * int(c) for s, c in zip(sums, centre)]
        single = [n * q - r * r for q, r in zip(found, rest)]  # n * n times the variance of a dimension
        covariance = np.diag([v / n**2 for v in single])
        for i, j, q in zip(first.tolist(), second.tolist(), found[len(sums) :]):
            both = n * q - (rest[i] + rest[j]) ** 2
            covariance[i, j] = covariance[j, i] = (both - single[i] - single[j]) / (2 * n**2)
        values, axes = np.linalg.eigh(covariance)
        leading = np.argsort(-values)[:components]
        return cls(n, sums, axes[:, leading], values[leading], sum(single) / n**2)

    @property
    def explained(self) -> np.ndarray:
        """Share of the variance that each component has."""
        return np.maximum(self.variances, 0) / self.total if self.total else np.zeros(len(self.variances))

    def apply(self, vectors: DataFrame) -> DataFrame:
        """``vectors`` with ``deviation`` and ``whitened``, computed from ``values``; columns of those names are replaced.

        ``deviation`` is the exact sum over the dimensions of ``(n * x - sum) ** 2``, null where it
        does not fit a long integer. ``whitened`` has the vector's coordinate on each component over
        that component's standard deviation, null for a component without variance.
        """
        n, sums, mean = self.n, np.array(self.sums), np.array([s / self.n for s in self.sums])
        kept = self.explained > LEAST_SHARE
        project = self.components[:, kept] / np.sqrt(self.variances[kept])
        bits = 30 - len(sums).bit_length() // 2

        bound_batches()
        @F.arrow_udf("struct<deviation: long, whitened: array<double>>")
        def transformed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for column in batches:
                x = matrix(column) if len(column) else np.zeros((0, len(sums)), np.int64)
                away = _wide(_wide(x, 62 - n.bit_length()) * n - sums, bits)
                deviation = [v if v < 1 << 63 else None for v in (away * away).sum(axis=1).tolist()]
                whitened = np.full((len(x), len(kept)), np.nan)
                whitened[:, kept] = (x - mean) @ project
                flat = pa.array(whitened.ravel(), pa.float64(), from_pandas=True)
                lists = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * len(kept), flat)
                yield pa.StructArray.from_arrays([pa.array(deviation, pa.int64()), lists], ["deviation", "whitened"])

        return vectors.withColumn("_out", transformed("values")).withColumns({"deviation": F.col("_out.deviation"), "whitened": F.col("_out.whitened")}).drop("_out")


def identity_error(whitened: DataFrame, components: int) -> float | None:
    """Largest entry, without its sign, of the covariance of ``whitened`` minus the identity; null components are left out."""
    at = lambda i: F.col("whitened")[i]
    entries = [F.abs(F.covar_pop(at(i), at(j)) - (1.0 if i == j else 0.0)) for i in range(components) for j in range(i + 1)]
    return whitened.agg(F.array_max(F.array(*entries))).first()[0] if entries else None


def whitened_vectors(vectors: DataFrame, components: int = COMPONENTS, key: str = "vec_id", values: str = "embedding") -> DataFrame:
    """Every usable vector on the leading components: ``(vec_id, component, n, deviation, whitened, explained, identity_error)``.

    Components become ``floor(256 * c)`` first. The covariance is that of the different vectors, each
    counted once, so copies do not pull the components towards them. Vectors that are null or hold a
    null, NaN or infinity are left out; shorter ones count as ending in zeros. An empty table gives an
    empty result, and a table of equal vectors components with null ``whitened``.
    """
    rows = vectors.where(usable(values)).select(F.col(key).alias("vec_id"), scaled(values, SCALE).alias("values"))
    width = rows.agg(F.max(F.size("values"))).first()[0] or 0
    rows = rows.withColumn("values", padded("values", width))
    different = settled(rows.select("values").distinct())
    fitted = Whitening.fit(different, components) if width else None
    if fitted is None:
        return rows.sparkSession.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    error = identity_error(fitted.apply(different), len(fitted.variances))
    explained = F.array(*[F.lit(float(e)) for e in fitted.explained])
    return fitted.apply(rows).select("vec_id", "deviation", F.posexplode("whitened").alias("_at", "whitened")).select(
        "vec_id", (F.col("_at") + 1).cast("int").alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened",
        explained[F.col("_at")].alias("explained"), F.lit(error).cast("double").alias("identity_error"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The four leading whitened coordinates of every embedding."""
    return whitened_vectors(table(spark, root, "embeddings"))
