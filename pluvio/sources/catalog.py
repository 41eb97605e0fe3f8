"""Operators on the file catalogue: coordinate names, variable choice, audit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Long coordinate names and their canonical short forms.
COORD_ALIASES = {"latitude": "lat", "longitude": "lon"}
CANONICAL_COORDS = ("time", "lat", "lon")


def normalize_coords(grid_files: DataFrame, aliases: dict[str, str] | None = None) -> DataFrame:
    """Each file's coordinate names with long names renamed to canonical ones.

    Every alias is applied on its own, only to elements that equal it exactly
    (case-sensitive). ``renamed`` counts the replaced elements.
    """
    aliases = aliases or COORD_ALIASES

    def rename(name: Column) -> Column:
        expr = None
        for long_name, short in aliases.items():
            expr = F.when(name == long_name, F.lit(short)) if expr is None else expr.when(name == long_name, F.lit(short))
        return expr.otherwise(name)

    renamed = F.size(F.filter(F.col("coord_names"), lambda n: n.isin(*aliases.keys())))
    return grid_files.select(
        "file_id",
        F.transform(F.col("coord_names"), rename).alias("coords"),
        renamed.cast("int").alias("renamed"),
    )


def select_variable(grid_files: DataFrame, name: str | None = None) -> DataFrame:
    """The file's rainfall variable.

    With ``name`` given: that name if the file lists it, else NULL. Without:
    the file's ``var_name`` if listed, else its first data variable (NULL for
    none). ``by_name`` tells whether a name matched rather than a position.
    """
    data_vars = F.col("data_vars")
    if name is not None:
        present = F.array_contains(data_vars, F.lit(name))
        variable = F.when(present, F.lit(name))
        by_name = F.coalesce(present, F.lit(False))
    else:
        present = F.coalesce(F.array_contains(data_vars, F.col("var_name")), F.lit(False))
        variable = F.when(present, F.col("var_name")).otherwise(F.get(data_vars, 0))
        by_name = present
    return grid_files.select("file_id", variable.alias("variable"), by_name.alias("by_name"))


def schema_audit(grid_files: DataFrame) -> DataFrame:
    """Coordinate and variable names of each file and whether they drift.

    ``lat_name``/``lon_name`` are the names the file uses for latitude and
    longitude; ``drift`` is true when the coordinate list differs, as an
    ordered list, from ``time, lat, lon``.
    """
    coords = F.col("coord_names")

    def pick(short: str, long_name: str) -> Column:
        return (F.when(F.array_contains(coords, F.lit(short)), F.lit(short))
                .when(F.array_contains(coords, F.lit(long_name)), F.lit(long_name)))

    canonical = F.array(*[F.lit(c) for c in CANONICAL_COORDS])
    return grid_files.select(
        F.col("path").alias("file"),
        F.col("year").cast("int").alias("year"),
        coords.alias("coords"),
        F.col("data_vars").alias("data_vars"),
        pick("lat", "latitude").alias("lat_name"),
        pick("lon", "longitude").alias("lon_name"),
        F.coalesce(~(coords == canonical), F.lit(True)).alias("drift"),
    )
