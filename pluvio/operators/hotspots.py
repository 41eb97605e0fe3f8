"""Hot spots: where a cell and its surroundings see more extreme rain than the year's other cells (Getis-Ord Gi*)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.functions.geo import bucket_edge, buckets, haversine_km, nearby_buckets
from pluvio.session import settled

RADIUS_KM = 250.0
#: Beyond this z value chance explains a cluster in fewer than 1 of 20 cells.
CLUSTER_Z = 1.96


def extreme_shares(obs: DataFrame, q: float = 0.95) -> DataFrame:
    """``lat, lon, shares``: for each year with a valid value, the share of values above the cell's own q-th percentile.

    ``shares`` holds ``(year, share)``. Threshold and shares come from one pass over each cell's series.
    """
    cells = obs.where(F.col("pr").isNotNull()).groupBy("lat", "lon").agg(
        F.percentile("pr", F.lit(q)).alias("_limit"), F.collect_list(F.struct("year", "pr")).alias("_days"))

    def share(year: F.Column) -> F.Column:
        days = F.filter("_days", lambda d: d["year"] == year)
        return F.size(F.filter(days, lambda d: d["pr"] > F.col("_limit"))) / F.size(days)

    years = F.array_distinct(F.transform("_days", lambda d: d["year"]))
    return cells.select("lat", "lon", F.transform(years, lambda y: F.struct(y.alias("year"), share(y).alias("share"))).alias("shares"))


def hotspots(cells: DataFrame, radius_km: float = RADIUS_KM) -> DataFrame:
    """``lat, lon, year, extreme_share, neighbours, z, cluster`` from the ``shares`` of every cell.

    ``z`` compares the sum over the cells within ``radius_km``, the cell itself included, with what it
    would be if the year's values were dealt out at random. ``cluster`` is hot, cold or none. ``z`` is
    NULL in a year in which all cells are neighbours or all have the same share.

    Cells are placed in buckets as wide as the radius and look into the adjacent ones, so only nearby
    cells are compared. A pair of cells meets once for all years.
    """
    cells = settled(cells)
    years = [r[0] for r in cells.select(F.explode("shares.year").alias("year")).distinct().orderBy("year").collect()]
    if not years:
        return cells.sparkSession.createDataFrame([], "lat double, lon double, year int, extreme_share double, neighbours bigint, z double, cluster string")
    share = F.map_from_entries("shares")
    fields = cells.select("lat", "lon", *[F.try_element_at(share, F.lit(y)).alias(f"x{y}") for y in years])

    edge = bucket_edge(radius_km)
    x, y, z = buckets("lat", "lon", edge)
    other = fields.select(F.col("lat").alias("_lat"), F.col("lon").alias("_lon"), *[f"x{y}" for y in years], F.explode(nearby_buckets("lat", "lon", edge)).alias("_bucket"))
    pairs = fields.select("lat", "lon", F.struct(x.alias("bx"), y.alias("by"), z.alias("bz")).alias("_bucket")).join(other, "_bucket").where(
        haversine_km(F.col("lat"), F.col("lon"), F.col("_lat"), F.col("_lon")) <= radius_km)
    sums = pairs.groupBy("lat", "lon").agg(*[f(f"x{y}").alias(f"{name}{y}") for y in years for f, name in ((F.sum, "sum"), (F.count, "w"))])
    around = sums.select("lat", "lon", F.map_from_arrays(F.array(*map(F.lit, years)), F.array(*[F.struct(F.col(f"sum{y}").alias("sum"), F.col(f"w{y}").alias("w")) for y in years])).alias("_around"))

    rows = cells.select("lat", "lon", F.inline("shares"))
    all_cells = rows.groupBy("year").agg(F.count("share").alias("_n"), F.avg("share").alias("_m"), F.stddev_pop("share").alias("_d"), (F.min("share") < F.max("share")).alias("_differ"))
    rows = rows.join(around, ["lat", "lon"]).join(F.broadcast(all_cells), "year").withColumn("_near", F.element_at("_around", F.col("year")))
    n, w = F.col("_n"), F.col("_near.w")
    value = (F.col("_near.sum") - w * F.col("_m")) / (F.col("_d") * F.sqrt((n * w - w * w) / (n - 1)))
    found = rows.select("lat", "lon", "year", F.col("share").alias("extreme_share"), w.alias("neighbours"), F.when((w < n) & F.col("_differ"), value).alias("z"))
    return found.withColumn("cluster", F.when(F.col("z") >= CLUSTER_Z, "hot").when(F.col("z") <= -CLUSTER_Z, "cold").otherwise("none"))
