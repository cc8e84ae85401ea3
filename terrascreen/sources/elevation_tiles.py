"""Elevation stored as array tiles with their bounds, so that a clip reads only the tiles that it touches.

A tile is one row: a square piece of a raster with its cells in one array. Tiles lie in a folder for each degree of
longitude and latitude, so a clip opens the folders around its box only, and within those Parquet's own figures on the
bounds skip what lies beside it.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrascreen.operators.raster import TILE

TILE_ROW = ("raster_id string, tr int, tc int, row0 int, col0 int, height int, width int, min_x double, min_y double, max_x double, max_y double, "
            "elevations array<double>")
_PLACE = ["width", "height", "origin_x", "origin_y", "step_x", "step_y"]


def _tile_of(tile: int):
    def rows(pdf):
        import numpy as np
        import pandas as pd

        one = pdf.iloc[0]
        r0, c0 = int(one["tr"]) * tile, int(one["tc"]) * tile
        h, w = min(tile, int(one["height"]) - r0), min(tile, int(one["width"]) - c0)
        values = np.full((h, w), np.nan)
        values[pdf["row_idx"] - r0, pdf["col_idx"] - c0] = pdf["elevation"]
        xs = [one["origin_x"] + c * one["step_x"] for c in (c0, c0 + w)]
        ys = [one["origin_y"] + r * one["step_y"] for r in (r0, r0 + h)]
        return pd.DataFrame([[one["raster_id"], one["tr"], one["tc"], r0, c0, h, w, min(xs), min(ys), max(xs), max(ys), values.ravel()]],
                            columns=[c.split()[0] for c in TILE_ROW.split(", ")])
    return rows


def save_tiles(cells: DataFrame, meta: DataFrame, path: str, tile: int = TILE) -> None:
    """Store elevation cells as tiles in the new folder ``path``.

    ``cells`` has ``raster_id, row_idx, col_idx, elevation`` and ``meta`` a row for each raster, in degrees. Cells of unknown rasters,
    outside their grid or without an elevation are left out; of repeated positions one is kept.
    """
    r, c = F.col("row_idx"), F.col("col_idx")
    placed = cells.where("elevation is not null").select("raster_id", "row_idx", "col_idx", F.col("elevation").cast("double").alias("elevation")).join(
        meta.select("raster_id", *_PLACE), "raster_id").where((r >= 0) & (r < F.col("height")) & (c >= 0) & (c < F.col("width")))
    tiles = placed.withColumns({"tr": F.floor(r / tile).cast("int"), "tc": F.floor(c / tile).cast("int")}).groupBy(
        "raster_id", "tr", "tc").applyInPandas(_tile_of(tile), TILE_ROW)
    degree = {"lon": F.floor("min_x").cast("int"), "lat": F.floor("min_y").cast("int")}
    tiles.withColumns(degree).repartition("lon", "lat").sortWithinPartitions("lon", "lat", "min_y", "min_x").write.partitionBy("lon", "lat").parquet(
        f"{path}/tiles")
    widest = meta.agg(F.max(F.greatest(F.abs("step_x"), F.abs("step_y")) * tile).alias("span"))
    widest.withColumn("tile", F.lit(tile)).coalesce(1).write.parquet(f"{path}/about")


def open_tiles(spark: SparkSession, path: str, box: tuple[float, float, float, float] | None = None) -> DataFrame:
    """The stored tiles, or those that touch ``box`` (smallest and largest longitude, then latitude); no others are read."""
    tiles = spark.read.schema(f"{TILE_ROW}, lon int, lat int").parquet(f"{path}/tiles")
    if box is not None:
        x0, x1, y0, y1 = box
        span = spark.read.parquet(f"{path}/about").first().span or 0.0  # a tile may begin in a degree before the box
        tiles = tiles.where(F.col("lon").between(math.floor(x0 - span), math.floor(x1)) & F.col("lat").between(math.floor(y0 - span), math.floor(y1)))
        tiles = tiles.where((F.col("min_x") <= x1) & (F.col("max_x") >= x0) & (F.col("min_y") <= y1) & (F.col("max_y") >= y0))
    return tiles.drop("lon", "lat")


def cells_of_windows(tiles: DataFrame, windows: DataFrame, key: str, tile: int = TILE) -> DataFrame:
    """``key, raster_id, row_idx, col_idx, elevation`` of the cells in each index window ``raster_id, r0, r1, c0, c1``.

    Windows meet whole tiles, and only the cells inside them leave the arrays.
    """
    touched = lambda low, high: F.explode(F.sequence(F.floor(F.col(low) / tile).cast("int"), F.floor(F.col(high) / tile).cast("int")))
    w = windows.select(key, "raster_id", "r0", "r1", "c0", "c1").withColumn("tr", touched("r0", "r1")).withColumn("tc", touched("c0", "c1"))
    met = w.join(tiles, ["raster_id", "tr", "tc"])
    first, last = F.greatest("r0", "row0"), F.least(F.col("r1"), F.col("row0") + F.col("height") - 1)
    left, right = F.greatest("c0", "col0"), F.least(F.col("c1"), F.col("col0") + F.col("width") - 1)
    met = met.withColumns({"left": left, "n": right - left + 1}).withColumn("row_idx", F.explode(F.sequence(first, last)))
    begin = (F.col("row_idx") - F.col("row0")) * F.col("width") + F.col("left") - F.col("col0") + 1
    row = met.select(key, "raster_id", "row_idx", "left", F.posexplode(F.slice("elevations", begin, F.col("n"))).alias("at", "elevation"))
    return row.where(~F.isnan("elevation")).select(key, "raster_id", "row_idx", (F.col("left") + F.col("at")).alias("col_idx"), "elevation")
