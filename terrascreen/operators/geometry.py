"""Whole-table geometry transforms: edges, projection, bounds and area."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrascreen.functions.projection import project_parts, with_utm
from terrascreen.functions.wkt import bounds


def explode_edges(df: DataFrame, geom_col: str, keys: Sequence[str]) -> DataFrame:
    """One row per straight edge of every ring or path.

    Output: ``keys``, ``part_no``, ``ring_no``, ``edge_no`` and the endpoint
    coordinates ``ax, ay, bx, by`` in the geometry's own CRS. Rows with a null
    geometry give no edges.
    """
    keys = list(keys)
    parts = df.select(*keys, F.posexplode(F.col(geom_col)["parts"]).alias("part_no", "_part"))
    rings = parts.select(*keys, "part_no", F.posexplode("_part").alias("ring_no", "_ring"))
    n = F.size("_ring")
    pairs = F.zip_with(
        F.slice("_ring", 1, n - 1),
        F.slice("_ring", 2, n - 1),
        lambda a, b: F.struct(a["x"].alias("ax"), a["y"].alias("ay"), b["x"].alias("bx"), b["y"].alias("by")),
    )
    return rings.where(n >= 2).select(
        *keys, "part_no", "ring_no", F.posexplode(pairs).alias("edge_no", "_e")
    ).select(*keys, "part_no", "ring_no", "edge_no", "_e.ax", "_e.ay", "_e.bx", "_e.by")


def project_edges(edges: DataFrame, srid: int = 26917) -> DataFrame:
    """Move degree edge endpoints to UTM metres with flat, code-generated math."""
    return with_utm(edges, [("ax", "ay", "ax", "ay"), ("bx", "by", "bx", "by")], srid)


def with_bounds(df: DataFrame, geom_col: str, prefix: str = "") -> DataFrame:
    """Add ``min_x, min_y, max_x, max_y`` of the geometry's vertices."""
    b = bounds(F.col(geom_col))
    return df.withColumns(
        {f"{prefix}min_x": b["min_x"], f"{prefix}min_y": b["min_y"],
         f"{prefix}max_x": b["max_x"], f"{prefix}max_y": b["max_y"]}
    )


def ring_signed_area(ring: Column) -> Column:
    """Shoelace signed area of a closed ring of (x, y) structs."""
    n = F.size(ring)
    cross = F.zip_with(
        F.slice(ring, 1, n - 1), F.slice(ring, 2, n - 1), lambda a, b: a["x"] * b["y"] - b["x"] * a["y"]
    )
    return F.aggregate(cross, F.lit(0.0), lambda acc, c: acc + c) / F.lit(2.0)


def polygon_area(parts: Column) -> Column:
    """Planar area: each part's shell minus its holes, summed over parts."""
    per_part = F.transform(
        parts,
        lambda p: F.abs(ring_signed_area(F.element_at(p, 1)))
        - F.aggregate(F.slice(p, 2, F.greatest(F.size(p) - 1, F.lit(0))), F.lit(0.0),
                      lambda acc, r: acc + F.abs(ring_signed_area(r))),
    )
    return F.aggregate(per_part, F.lit(0.0), lambda acc, a: acc + a)


def projected_parts(geom_col: str, srid: int = 26917) -> Column:
    return project_parts(F.col(geom_col)["parts"], srid)
