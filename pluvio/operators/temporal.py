"""Yearly aggregates and least-squares trends with significance tests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvio.functions.stats import student_t_two_sided

SERIES = ("avg_precipitation", "max_precipitation")
FIT_COLUMNS = ("n", "slope", "intercept", "r", "r2", "p_value", "stderr")


def yearly_stats(valid: DataFrame, col: str = "pr") -> DataFrame:
    """Unweighted mean and maximum over all valid cell-days of each year.

    Not an annual total and not area-weighted: every cell-day weighs once.
    """
    x = F.nanvl(F.col(col), F.lit(None).cast("double"))
    return (valid.where(x.isNotNull()).groupBy("year")
            .agg(F.avg(x).alias("avg_precipitation"), F.max(x).alias("max_precipitation")))


def fit_columns(n: Column, sxx: Column, syy: Column, sxy: Column, avg_x: Column, avg_y: Column) -> list[Column]:
    """OLS fit statistics from sufficient statistics.

    n < 2 or constant x: all NULL. Constant y: slope 0, intercept y, r, r2 and
    p NULL, stderr 0. n = 2 or |r| = 1 otherwise: p 0 and stderr 0.
    Otherwise r = Sxy / sqrt(Sxx Syy) clamped, r2 = r^2,
    stderr = sqrt((1 - r2) Syy / Sxx / (n - 2)), and p is the two-sided
    Student t probability of t = r sqrt((n - 2) / (1 - r2)).
    """
    null = F.lit(None).cast("double")
    undefined = (n < 2) | (sxx <= 0) | sxx.isNull()
    flat = syy == 0
    slope = F.when(undefined, null).when(flat, F.lit(0.0)).otherwise(sxy / sxx)
    intercept = F.when(undefined, null).when(flat, avg_y).otherwise(avg_y - (sxy / sxx) * avg_x)
    r_raw = sxy / F.sqrt(sxx * syy)
    r = F.when(undefined | flat, null).otherwise(F.least(F.greatest(r_raw, F.lit(-1.0)), F.lit(1.0)))
    r2 = r * r
    nu = (n - 2).cast("double")
    exact = (n == 2) | (F.abs(r) == 1.0)
    stderr = (F.when(undefined, null).when(flat | exact, F.lit(0.0))
              .otherwise(F.sqrt((F.lit(1.0) - r2) * syy / sxx / nu)))
    t = r * F.sqrt(nu / (F.lit(1.0) - r2))
    p = F.when(undefined | flat, null).when(exact, F.lit(0.0)).otherwise(student_t_two_sided(t, n - 2))
    return [n.cast("long").alias("n"), slope.alias("slope"), intercept.alias("intercept"), r.alias("r"),
            r2.alias("r2"), p.alias("p_value"), stderr.alias("stderr")]


def linear_fit(points: DataFrame, x: str, y: str, by: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Least-squares fit of ``y`` on ``x`` per ``by`` group: ``*by`` + fit columns.

    One aggregation of the sufficient statistics (regr_count, regr_sxx,
    regr_syy, regr_sxy, regr_avgx, regr_avgy); pairs with a NULL are skipped.
    """
    xc, yc = F.col(x).cast("double"), F.col(y).cast("double")
    agg = points.groupBy(*by).agg(
        F.regr_count(yc, xc).alias("_n"), F.regr_sxx(yc, xc).alias("_sxx"), F.regr_syy(yc, xc).alias("_syy"),
        F.regr_sxy(yc, xc).alias("_sxy"), F.regr_avgx(yc, xc).alias("_ax"), F.regr_avgy(yc, xc).alias("_ay"))
    fit = fit_columns(F.col("_n"), F.col("_sxx"), F.col("_syy"), F.col("_sxy"), F.col("_ax"), F.col("_ay"))
    return agg.select(*by, *fit)


def series_points(points: DataFrame, x: str = "year", ys: tuple[str, ...] = SERIES,
                  by: tuple[str, ...] = ()) -> DataFrame:
    """Long form ``*by, series, x, observed`` of several y columns."""
    return points.select(*by, x, *[F.col(y).cast("double").alias(y) for y in ys]).unpivot(
        ids=[*by, x], values=list(ys), variableColumnName="series", valueColumnName="observed")


def linear_trend(points: DataFrame, x: str = "year", ys: tuple[str, ...] = SERIES,
                 by: tuple[str, ...] = ()) -> DataFrame:
    """Fit of each ``ys`` column on ``x``: one row per ``(*by, series)``."""
    return linear_fit(series_points(points, x, ys, by), x, "observed", [*by, "series"])


def trend_fitted(points: DataFrame, x: str = "year", ys: tuple[str, ...] = SERIES,
                 by: tuple[str, ...] = ()) -> DataFrame:
    """Each point next to its own series' fitted value: ``*by, series, x, observed, fitted``."""
    long = series_points(points, x, ys, by)
    fits = linear_fit(long, x, "observed", [*by, "series"]).select(*by, "series", "slope", "intercept")
    joined = long.join(fits, [*by, "series"], "left")
    return joined.select(*by, "series", F.col(x).cast("int").alias(x), "observed",
                         (F.col("intercept") + F.col("slope") * F.col(x)).alias("fitted"))


def trend_residuals(fitted: DataFrame) -> DataFrame:
    """Residual and the band between observed and fitted values (NULL without a fit)."""
    o, f = F.col("observed"), F.col("fitted")
    null = F.lit(None).cast("double")
    return fitted.select(
        *fitted.columns,
        F.when(f.isNull(), null).otherwise(o - f).alias("residual"),
        F.when(f.isNull(), null).otherwise(F.least(o, f)).alias("band_low"),
        F.when(f.isNull(), null).otherwise(F.greatest(o, f)).alias("band_high"),
    )


def cell_trend_map(valid: DataFrame, col: str = "pr", cell: tuple[str, ...] = ("lat", "lon")) -> DataFrame:
    """Per-cell trend of the yearly mean: ``*cell`` + fit columns.

    The first aggregation (cell, year) runs partial map-side; the fit then
    groups the yearly points, about ten per cell, by cell.
    """
    x = F.nanvl(F.col(col), F.lit(None).cast("double"))
    points = valid.where(x.isNotNull()).groupBy(*cell, "year").agg(F.avg(x).alias("y"))
    return linear_fit(points, "year", "y", list(cell))
