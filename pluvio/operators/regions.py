"""Rainfall regions: cells grouped by their course of rainfall over the year."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvio.session import settled

CELL = ("lat", "lon")
REGIONS = 5
#: K-means finds a local optimum, so the best of several starts is kept.
STARTS = 8
#: Decimals of a profile. Sums of the same values in another order differ beyond them.
DECIMALS = 9


def yearly_profiles(days: DataFrame, cell: tuple[str, ...] = CELL) -> DataFrame:
    """``*cell, profile``: mean valid value in each calendar month. Cells that lack one are left out."""
    months = [F.avg(F.when(F.month("date") == k, F.col("pr"))) for k in range(1, 13)]
    profiles = days.groupBy(*cell).agg(F.array(*[F.round(m, DECIMALS) for m in months]).alias("profile"))
    return profiles.where(~F.exists("profile", lambda m: m.isNull()))


def _nearest(centres: list[list[float]]) -> Column:
    """Distance to and number of the nearest centre; the first of equally near ones."""
    distance = lambda c: F.sqrt(F.aggregate(F.zip_with("profile", F.lit(c), lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda total, d: total + d))
    return F.array_min(F.array(*[F.struct(distance(c).alias("distance"), F.lit(k).alias("region")) for k, c in enumerate(centres)]))


def _centres(kinds: DataFrame, k: int) -> list[list[float]]:
    """Mean profiles of the best division of the profiles ``kinds``, of which ``cells`` cells each have one."""
    few = [r["profile"] for r in kinds.select("profile").limit(k + 1).collect()]
    if len(few) <= k:
        return few
    points = kinds.select(array_to_vector("profile").alias("features"), F.col("cells").cast("double").alias("cells"))
    models = [KMeans(k=k, seed=seed, weightCol="cells", maxIter=50).fit(points) for seed in range(STARTS)]
    best = min(models, key=lambda model: model.summary.trainingCost)
    centres = [c.tolist() for c in best.clusterCenters()]
    return _balanced(kinds, centres + [few[0]] * (k - len(centres)))


def _balanced(kinds: DataFrame, centres: list[list[float]], passes: int = 100) -> list[list[float]]:
    """Move every centre to the mean of its region until none moves. A centre without a region moves to the profile farthest from its own."""
    total = lambda at: F.sum(F.col("profile")[at] * F.col("cells")) / F.sum("cells")
    for _ in range(passes):
        regions = kinds.withColumn("_near", _nearest(centres)).groupBy("_near.region").agg(
            F.array(*[total(at) for at in range(len(centres[0]))]).alias("mean"), F.max(F.struct("_near.distance", "profile")).alias("far")).collect()
        moved = {r["region"]: r["mean"] for r in regions}
        far = sorted((r["far"] for r in regions), key=lambda f: -f["distance"])
        for empty, spare in zip([c for c in range(len(centres)) if c not in moved], far):
            moved[empty] = spare["profile"]
        after = [list(moved.get(c, centre)) for c, centre in enumerate(centres)]
        still = len(regions) == len(centres) and all(abs(a - b) <= 1e-9 * (1 + abs(a)) for old, new in zip(centres, after) for a, b in zip(old, new))
        centres = after
        if still:
            break
    return centres


def rainfall_regions(profiles: DataFrame, k: int = REGIONS, cell: tuple[str, ...] = CELL) -> DataFrame:
    """``*cell, region, distance``: the region of every cell and its distance to that region's mean profile.

    Regions are numbered from 1 by their mean rainfall. They minimise the sum of squared distances, none is
    empty, and cells with equal profiles share one. With no more than ``k`` different profiles each is a region.
    """
    profiles = settled(profiles)
    kinds = settled(profiles.groupBy("profile").agg(F.count(F.lit(1)).alias("cells")))
    centres = sorted(_centres(kinds, k), key=sum)
    if not centres:
        return profiles.select(*cell, F.lit(0).alias("region"), F.lit(0.0).alias("distance"))
    near = profiles.withColumn("_near", _nearest(centres))
    return near.select(*cell, (F.col("_near.region") + 1).alias("region"), F.col("_near.distance").alias("distance"))
