"""Parcel and line layers stored for repeated proximity runs, laid out along a space-filling curve.

Both layers name the grid cells that they touch. A cell's number is its place on a Z-order curve. Cells are dealt into the
same buckets on both sides, so a run over stored layers joins bucket with bucket: nothing is parsed, projected or moved
before the join has found its pairs. Each bucket lies in the order of the curve, so a run over one area skips most of it.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrascreen.operators.proximity import BOX, box_cells, grid_size, polygon_boxes, segment_cells

#: Moves cell indices into the range above zero.
_MIDDLE = 1 << 20


class CurveLayers(NamedTuple):
    """Stored layers: boxes and segments by grid cell, geometry and attributes by parcel."""

    boxes: DataFrame
    segments: DataFrame
    parcels: DataFrame
    lines: DataFrame
    reach_m: float
    srid: int


def curve_number(cx: Column, cy: Column) -> Column:
    """The number of a grid cell on the Z-order curve: the bits of its two indices in turn."""
    # Binary digits read in base 4 leave a free bit beside each.
    spread = lambda v: F.conv(F.bin(v + _MIDDLE), 4, 10).cast("long")
    return spread(cx) + F.lit(2) * spread(cy)


def _on_curve(df: DataFrame) -> DataFrame:
    return df.withColumn("cell", curve_number(F.col("cx"), F.col("cy"))).drop("cx", "cy")


def _save(df: DataFrame, path: str, buckets: int, key: str) -> None:
    name = f"layer_{uuid.uuid4().hex}"
    # Dealt as the buckets are, so that each is one file.
    df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key).option("path", path).saveAsTable(name)
    df.sparkSession.sql(f"DROP TABLE {name}")  # forgets the name; the files stay


def _open(spark: SparkSession, path: str, buckets: int, key: str) -> DataFrame:
    name = f"layer_{uuid.uuid4().hex}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(path).schema)
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS "
              f"LOCATION '{path}'")
    return spark.table(name)


_KEYS = {"boxes": "cell", "segments": "cell", "parcels": "parcel_key", "lines": "line_key"}


def save_curve_layers(parcels: DataFrame, lines: DataFrame, segments: DataFrame, path: str, reach_m: float, srid: int = 26917,
                      buckets: int = 16) -> CurveLayers:
    """Store layers for runs of up to ``reach_m`` metres in the new folder ``path`` and open them.

    ``parcels`` has ``parcel_key``, a parsed ``geom`` and any attributes, ``lines`` has ``line_key`` and attributes, and
    ``segments`` has the lines' projected segments. Parcels without a geometry are stored, but found by no run.
    """
    spark, size = parcels.sparkSession, grid_size(reach_m)
    _save(parcels, f"{path}/parcels", buckets, _KEYS["parcels"])
    shapes = spark.read.parquet(f"{path}/parcels").where(F.col("geom").isNotNull())
    _save(_on_curve(box_cells(polygon_boxes(shapes, "parcel_key", "geom", srid).select("parcel_key", *BOX), size)), f"{path}/boxes", buckets, _KEYS["boxes"])
    _save(_on_curve(segment_cells(segments, size, reach_m)), f"{path}/segments", buckets, _KEYS["segments"])
    _save(lines, f"{path}/lines", buckets, _KEYS["lines"])
    spark.createDataFrame([(float(reach_m), srid, buckets)], "reach_m double, srid int, buckets int").coalesce(1).write.parquet(f"{path}/about")
    return open_curve_layers(spark, path)


def open_curve_layers(spark: SparkSession, path: str) -> CurveLayers:
    """Layers that an earlier run or another session stored."""
    about = spark.read.parquet(f"{path}/about").first()
    tables = {name: _open(spark, f"{path}/{name}", about.buckets, key) for name, key in _KEYS.items()}
    return CurveLayers(**tables, reach_m=about.reach_m, srid=about.srid)
