"""Distances in each parcel's own UTM zone, with the lines of all zones.

A UTM projection depends only on the longitude from its central meridian. A parcel of another zone is therefore turned around
the Earth's axis until it lies in the projection's zone, and so is a copy of all lines. The copies of different zones are then moved far apart in the
plane, so that one search serves all zones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrascreen.functions.projection import utm_zone_of
from terrascreen.functions.text import MILES_PER_METRE
from terrascreen.functions.wkt import bounds
from terrascreen.operators.proximity import line_segments, nearest_join, nearest_within, polygon_boxes, polygon_edges
from terrascreen.plans.layers import line_layer, parcel_layer
from terrascreen.plans.parcels import parcel_upsert
from terrascreen.session import stored
from terrascreen.sources.tables import read_table

SRID = 26917
#: Metres between the planes of neighbouring zones, more than any two points of one plane are apart.
APART_M = 2.0e7


def utm_zone(geom: Column) -> Column:
    """The UTM zone of the middle of a geometry's degree bounds."""
    b = bounds(geom)
    return (F.floor(((b["min_x"] + b["max_x"]) / 2 + 180) / 6) + 1).cast("int")


def _turned(geom: Column, zone: Column) -> Column:
    """The geometry moved in longitude from ``zone`` to the projection's zone."""
    by = (F.lit(utm_zone_of(SRID)[0]) - zone) * 6.0
    move = lambda v: F.struct((v["x"] + by).alias("x"), v["y"].alias("y"))
    return geom.withField("parts", F.transform(geom["parts"], lambda p: F.transform(p, lambda r: F.transform(r, move))))


def _in_plane(df: DataFrame, key: str, zones: DataFrame | None, *columns: str) -> DataFrame:
    """Projected rows moved to the plane of their zone."""
    df = df if zones is None else df.join(zones, key)
    away = (F.col("zone") - utm_zone_of(SRID)[0]) * APART_M
    return df.withColumns({c: F.col(c) + away for c in columns}).drop("zone")


def line_gains(spark: SparkSession, parcels: DataFrame, lines: DataFrame, max_miles: float = 1.0) -> DataFrame:
    """Parcels that proposed lines would bring nearer to the grid than any existing line.

    ``parcels`` has one row per parcel, ``lines`` is the raw table. A line is proposed if its status says so, in any case and
    spacing; all others exist. A parcel gets a row if its nearest proposed line is at most ``max_miles`` away and nearer than every existing
    one. ``existing_miles`` is null without existing lines, and ``newly_near`` says that none is within ``max_miles``. Lines
    should lie within 45 degrees of longitude of the parcels.
    """
    layer = parcel_layer(parcels).select("parcel_key", "geom")
    layer = stored(layer.withColumn("zone", utm_zone(F.col("geom"))), "parcels-by-zone").where(F.col("geom").isNotNull())
    zones = [r[0] for r in layer.select("zone").distinct().collect()]  # at most 60
    turned = layer.select("parcel_key", "zone", _turned(F.col("geom"), F.col("zone")).alias("geom"))
    of = turned.select("parcel_key", "zone")
    edges = stored(_in_plane(polygon_edges(turned, "parcel_key", "geom", SRID), "parcel_key", of, "ax", "bx"), "edges-by-zone")
    boxes = stored(_in_plane(polygon_boxes(turned, "parcel_key", "geom", SRID), "parcel_key", of, "min_x", "max_x"), "boxes-by-zone")

    usable = stored(line_layer(lines, keep_unusable=True), "lines").where(F.col("geom").isNotNull())
    status = lines.select("line_key", F.coalesce(F.upper(F.trim("status")) == "PROPOSED", F.lit(False)).alias("proposed"))
    copies = usable.join(status, "line_key").withColumn("zone", F.explode(F.array(*map(F.lit, zones)).cast("array<int>")))

    def segments(proposed: bool) -> DataFrame:
        parts = [_in_plane(line_segments(
            copies.where((F.col("proposed") == proposed) & (F.col("zone") == z)).select("line_key", _turned(F.col("geom"), F.lit(z)).alias("geom")),
            "line_key", "geom", SRID).withColumn("zone", F.lit(z)), "line_key", None, "ax", "bx") for z in zones]
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return stored(out, "segments-by-zone")

    columns = ["parcel_key", "county_id", "parcel_id", "owner", "calc_acreage"]
    miles = lambda c: F.col(c) * F.lit(MILES_PER_METRE)
    if not zones:
        return parcels.select(*columns, *[F.lit(None).cast("double").alias(c) for c in ("proposed_miles", "proposed_voltage", "existing_miles")],
                              F.lit(False).alias("newly_near")).limit(0)
    near = nearest_within(edges, boxes, segments(True), max_miles / MILES_PER_METRE * (1 + 1e-9) + 1e-3).join(
        usable.select("line_key", "voltage_of_closest_line"), "line_key").groupBy("parcel_key").agg(
        F.min("distance_m").alias("proposed_m"), F.max("voltage_of_closest_line").alias("proposed_voltage")).where(miles("proposed_m") <= max_miles)
    near = stored(near, "near-proposed-lines")
    # Only parcels that a proposed line comes near need their nearest existing one.
    close = lambda df: df.join(near.select("parcel_key"), "parcel_key", "left_semi")
    existing = nearest_join(spark, close(edges), close(boxes), segments(False)).groupBy("parcel_key").agg(F.min("distance_m").alias("existing_m"))
    gains = near.join(existing, "parcel_key", "left").where(F.col("existing_m").isNull() | (F.col("proposed_m") < F.col("existing_m")))
    return parcels.select(*columns).join(gains, "parcel_key").select(
        *columns, miles("proposed_m").alias("proposed_miles"), "proposed_voltage", miles("existing_m").alias("existing_miles"),
        (F.col("existing_m").isNull() | (miles("existing_m") > max_miles)).alias("newly_near"))


def proposed_line_gains(spark: SparkSession, base_dir: str, max_miles: float = 1.0) -> DataFrame:
    """Current parcels that gain from transmission lines still proposed, measured in their own UTM zones."""
    return line_gains(spark, stored(parcel_upsert(spark, base_dir), "current-parcels"), read_table(spark, base_dir, "tx_lines"), max_miles)
