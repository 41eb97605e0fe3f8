"""Per-cell statistics, summaries and field alignment."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvio.functions.numeric import round_half_even
from pluvio.operators.quantile import exact_quantiles
from pluvio.session import cached

CELL = ("lat", "lon")


def _value(col: str):
    return F.nanvl(F.col(col), F.lit(None).cast("double"))


def spatial_stats(obs: DataFrame, *, keep_empty: bool = False, col: str = "pr", cell: tuple[str, ...] = CELL) -> DataFrame:
    """Mean and maximum per cell: ``*cell, avg_precipitation, max_precipitation``.

    The sparse form drops missing values first, so always-missing cells are
    absent; ``keep_empty`` keeps them with NULL statistics (array-style
    reduction). One aggregation, partial map-side, shuffles per-cell partials.
    """
    x = _value(col)
    if not keep_empty:
        obs = obs.where(x.isNotNull())
    return obs.groupBy(*cell).agg(F.avg(x).alias("avg_precipitation"), F.max(x).alias("max_precipitation"))


def cell_yearly_stats(obs: DataFrame, col: str = "pr", cell: tuple[str, ...] = CELL) -> DataFrame:
    """Per (cell, year): valid and missing days, mean and maximum of the valid values."""
    x = _value(col)
    return obs.groupBy(*cell, "year").agg(
        F.count(x).alias("valid_days"),
        F.count_if(x.isNull()).alias("missing_days"),
        F.avg(x).alias("avg_precipitation"),
        F.max(x).alias("max_precipitation"),
    )


def missing_cells(obs: DataFrame, col: str = "pr", cell: tuple[str, ...] = CELL) -> DataFrame:
    """Cells with observation rows but no valid value: ``*cell, rows``."""
    x = _value(col)
    return (obs.groupBy(*cell)
            .agg(F.count(F.lit(1)).alias("rows"), F.count(x).alias("_valid"))
            .where(F.col("_valid") == 0)
            .drop("_valid"))


DESCRIBE_STATISTICS = ("count", "mean", "std", "min", "25%", "50%", "75%", "max")


def describe(df: DataFrame, cols: list[str] | tuple[str, ...]) -> DataFrame:
    """Summary statistics per column: ``column_name, statistic, value``.

    count (non-NULL), mean, sample std (NULL for one value), min, exact
    quartiles by linear interpolation and max; NULLs are skipped. Spark's
    ``summary()`` is not used because its quartiles are approximate. These are
    selected in passes that count values by range, so no task holds a column.
    """
    with cached(df.select(*[F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")).alias(c) for c in cols])) as held:
        moments = held.agg(*[f(c).alias(f"{f.__name__} {c}") for c in cols for f in (F.avg, F.stddev_samp)]).first()
        rows = []
        for c in cols:
            n, low, high, quartiles = exact_quantiles(held, c, (0.25, 0.5, 0.75), persist=False)
            values = (float(n), moments[f"avg {c}"], moments[f"stddev_samp {c}"] if n > 1 else None, low, *quartiles, high)
            rows += [(c, statistic, value) for statistic, value in zip(DESCRIBE_STATISTICS, values)]
    return df.sparkSession.createDataFrame(rows, "column_name string, statistic string, value double")


def align(frames: list[DataFrame], on: tuple[str, ...] = CELL) -> DataFrame:
    """Outer alignment of separately computed fields on shared coordinates.

    Keys found in any field are kept; a field missing for a key is NULL.
    """
    return reduce(lambda a, b: a.join(b, list(on), "full"), frames)


def round_numeric(df: DataFrame, digits: int = 3, cols: list[str] | None = None) -> DataFrame:
    """Numeric columns rounded half to even at ``digits`` decimals (NumPy ``round``)."""
    numeric = {"double", "float", "decimal"}
    cols = cols or [f.name for f in df.schema.fields if f.dataType.typeName() in numeric]
    return df.select(*[round_half_even(F.col(c).cast("double"), digits).alias(c) if c in cols else F.col(c)
                       for c in df.columns])


def head(df: DataFrame, order_by: list[str], n: int) -> DataFrame:
    """First ``n`` rows in ``order_by`` order with ``rank`` from 1.

    ``orderBy().limit()`` plans as a top-k per partition (TakeOrderedAndProject),
    so only ``n`` rows per task move; the rank is numbered over those ``n`` rows.
    """
    top = df.orderBy(*order_by).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order_by)).cast("int").alias("rank"), *df.columns)


def tail(df: DataFrame, order_by: list[str], n: int) -> DataFrame:
    """Last ``n`` rows in ``order_by`` order, returned ascending with ``rank`` from 1."""
    top = df.orderBy(*[F.col(c).desc() for c in order_by]).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order_by)).cast("int").alias("rank"), *df.columns)
