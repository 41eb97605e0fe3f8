"""Rainfall on a grid of another resolution, by the area that cells share."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Half the width of a stored cell, in degrees.
HALF = 0.125
#: Overlaps narrower than this are rounding.
SLIVER = 1e-9
#: Width in degrees of the blocks of new cells that are worked out together.
BLOCK = 3


def _band(south: Column, north: Column) -> Column:
    """sin(north) - sin(south): the share of a sphere's area between two latitudes, without cancellation."""
    return F.cos(F.radians((north + south) / 2)) * F.sin(F.radians((north - south) / 2)) * 2


def target_cells(lat: Column, lon: Column, resolution: float) -> Column:
    """Cells of the new grid that share area with the cell at ``lat``, ``lon``: structs ``(lat, lon, area, share)``.

    ``area`` is the shared area on a unit sphere and ``share`` that area over the target cell's. New cells are
    centred on multiples of ``resolution``, which must divide 180. They end at the poles and go on across 180 degrees.
    """
    rows, columns = round(180 / resolution), round(360 / resolution)
    if rows * resolution != 180 and not math.isclose(rows * resolution, 180):
        raise ValueError(f"a resolution of {resolution} degrees does not divide 180")
    half = resolution / 2

    def overlaps(low: Column, high: Column, origin: float) -> Column:
        """Numbers of the intervals of the new grid that [low, high] touches, counted from the one around ``origin``."""
        at = lambda x: (x - origin) / resolution + 0.5
        return F.sequence(F.floor(at(low) + SLIVER), F.greatest(F.ceil(at(high) - SLIVER) - 1, F.floor(at(low) + SLIVER)))

    south, north = F.greatest(lat - HALF, F.lit(-90.0)), F.least(lat + HALF, F.lit(90.0))
    west, east = lon - HALF, lon + HALF

    def across(i: Column) -> Column:
        centre = i * resolution - 90
        bottom, top = F.greatest(centre - half, F.lit(-90.0)), F.least(centre + half, F.lit(90.0))
        shared = _band(F.greatest(bottom, south), F.least(top, north))
        whole = _band(bottom, top) * math.radians(resolution)

        def along(j: Column) -> Column:
            middle = j * resolution - 180
            area = shared * F.radians(F.least(middle + half, east) - F.greatest(middle - half, west))
            return F.struct(F.round(centre, 9).alias("lat"), F.round(F.pmod(j, F.lit(columns)) * resolution - 180, 9).alias("lon"),
                            area.alias("area"), (area / whole).alias("share"))

        return F.transform(overlaps(west, east, -180.0), along)

    return F.flatten(F.transform(overlaps(south, north, -90.0), across))


def _block(lat: Column, lon: Column, resolution: float) -> Column:
    """Number of the block that holds the new cell around ``lat``, ``lon``."""
    rows, columns = round(180 / resolution) + 1, round(360 / resolution)
    down, across = min(rows, 180 // BLOCK), min(columns, 360 // BLOCK)
    row = F.least(F.greatest(F.floor((lat + 90) / resolution + 0.5), F.lit(0)), F.lit(rows - 1))
    column = F.pmod(F.floor((lon + 180) / resolution + 0.5), F.lit(columns))
    return (F.floor(row * down / rows) * across + F.floor(column * across / columns)).cast("int")


def in_blocks(rows: DataFrame, resolution: float) -> DataFrame:
    """``rows`` with a ``block``, once for each block of new cells that the stored cell at ``lat``, ``lon`` may share area with.

    Few cells lie at the edge of a block. Rows outside the globe's coordinates are left out.
    """
    reach = HALF + SLIVER
    corners = [_block(F.col("lat") + y, F.col("lon") + x, resolution) for y in (-reach, reach) for x in (-reach, reach)]
    there = F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180)
    return rows.where(there).withColumn("block", F.explode(F.array_distinct(F.array(*corners))))


def regridded(days: DataFrame, resolution: float) -> DataFrame:
    """``lat, lon, day, precipitation, coverage`` of every new cell and date with a valid value in it.

    ``precipitation`` is the mean of the valid values, weighted by shared area, and ``coverage`` the share of the new
    cell's area that they cover. Rain is neither lost nor made: on each date its sum by area stays the same. Cells
    centred outside the globe's coordinates are left out.

    A cell's overlaps are worked out once for its whole series. ``days`` may come with the ``block`` of ``in_blocks``;
    if each block's rows lie together already, they are not shuffled again.
    """
    days = days if "block" in days.columns else in_blocks(days, resolution)
    cells = days.where(F.col("pr").isNotNull()).groupBy("block", "lat", "lon").agg(F.collect_list(F.struct("date", "pr")).alias("_days"))
    targets = cells.select("block", "_days", F.explode(target_cells(F.col("lat"), F.col("lon"), resolution)).alias("_to"))
    targets = targets.where(F.col("block") == _block(F.col("_to.lat"), F.col("_to.lon"), resolution))
    rows = targets.select("block", "_to.*", F.inline("_days"))
    return rows.groupBy("block", "lat", "lon", F.col("date").alias("day")).agg(
        (F.sum(F.col("pr") * F.col("area")) / F.sum("area")).alias("precipitation"), F.sum("share").alias("coverage")).drop("block")
