"""Exact nearest-geometry joins without a cross join.

Polygons are cut into edges and lines into segments, both in metres. A square
grid turns "within r" into an equi-join on cell keys: every polygon's box,
widened by r, goes to the cells it touches, every line segment to the cells
its box touches (long segments are cut into pieces first, so a diagonal
line does not claim its whole bounding box). In a search for the nearest line,
the lines in a polygon's own cells shorten its r first, so that the pairs of a
polygon stay few however dense the lines are. All this happens within tiles of
many cells: a box moves to its tile once, a segment to the tiles in reach, and
copies for single cells are made and joined there. Boxes and segments that meet
are narrowed down by bounds on their distance before they move on; only what is
left is measured exactly, edge by edge.

All ties are kept: every line at a polygon's minimum distance gives a row.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrascreen.functions.planar import point_segment_distance, ray_crosses, segment_distance
from terrascreen.functions.projection import central_meridian, utm_zone_of, with_utm
from terrascreen.functions.wkt import bounds
from terrascreen.operators.geometry import explode_edges, project_edges
from terrascreen.session import stored

# Pad added to projected boxes so that rounding never drops a candidate.
BOX_PAD_M = 1.0
# Smallest grid cell used when the search radius is tiny.
MIN_CELL_M = 1000.0
# Grid cells along a tile's side.
TILE_CELLS = 8
TILE = ["tx", "ty"]
# Lets Spark join rows by cell where they lie by tile. By default it would move both sides again.
IN_TILES = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
BOX = ["min_x", "min_y", "max_x", "max_y"]
# Some outermost vertices of a polygon, as seen from its box's lower left corner.
VERTICES = [(f"vx{i}", f"vy{i}") for i in range(4)]


def polygon_edges(df: DataFrame, key: str, geom_col: str, srid: int = 26917) -> DataFrame:
    """Projected ring edges ``key, part_no, ring_no, edge_no, ax, ay, bx, by``."""
    return project_edges(explode_edges(df.where(F.col(geom_col).isNotNull()), geom_col, [key]), srid)


def polygon_boxes(df: DataFrame, key: str, geom_col: str, srid: int = 26917) -> DataFrame:
    """A projected box per polygon that is sure to hold all its vertices.

    The box comes from the degree bounds: transverse Mercator keeps the image
    of a longitude-latitude box inside the projections of its corners and of
    the points where it crosses the central meridian, plus a small pad.

    With the box come :data:`VERTICES`, the outermost vertices of the first
    ring, whose distance to a line the polygon's own can't exceed.
    """
    zone, _ = utm_zone_of(srid)
    cm = central_meridian(zone)
    b, ring = bounds(F.col(geom_col)), F.get(F.get(F.col(geom_col)["parts"], F.lit(0)), F.lit(0))
    turned = F.transform(ring, lambda v: F.struct(v["y"].alias("y"), v["x"].alias("x")))
    outermost = F.array(*[F.struct(v["x"].alias("x"), v["y"].alias("y")) for r in (ring, turned) for v in (F.array_min(r), F.array_max(r))])
    boxed = df.where(F.col(geom_col).isNotNull()).select(key, b.alias("_b"), outermost.alias("_v"))
    lon0, lon1, lat0, lat1 = F.col("_b.min_x"), F.col("_b.max_x"), F.col("_b.min_y"), F.col("_b.max_y")
    lon_cm = F.least(F.greatest(F.lit(cm), lon0), lon1)
    boxed = boxed.select(key, lon0.alias("lon0"), lon1.alias("lon1"), lat0.alias("lat0"), lat1.alias("lat1"), lon_cm.alias("loncm"),
                         *[F.col("_v")[i][c].alias(name) for i, at in enumerate(VERTICES) for c, name in zip("xy", at)])
    pts = [("lon0", "lat0"), ("lon0", "lat1"), ("lon1", "lat0"), ("lon1", "lat1"), ("loncm", "lat0"), ("loncm", "lat1")]
    boxed = with_utm(boxed, [(x, y, f"_e{i}", f"_n{i}") for i, (x, y) in enumerate(pts)] + [(x, y, x, y) for x, y in VERTICES], srid)
    es = [F.col(f"_e{i}") for i in range(len(pts))]
    ns = [F.col(f"_n{i}") for i in range(len(pts))]
    min_x, min_y = F.least(*es) - BOX_PAD_M, F.least(*ns) - BOX_PAD_M
    return boxed.select(
        key, min_x.alias("min_x"), min_y.alias("min_y"),
        (F.greatest(*es) + BOX_PAD_M).alias("max_x"), (F.greatest(*ns) + BOX_PAD_M).alias("max_y"),
        *[(F.col(name) - low).cast("float").alias(name) for at in VERTICES for name, low in zip(at, (min_x, min_y))],
    )


def line_segments(df: DataFrame, key: str, geom_col: str, srid: int = 26917) -> DataFrame:
    """Projected line segments ``key, part_no, edge_no, ax, ay, bx, by``."""
    return polygon_edges(df, key, geom_col, srid).drop("ring_no")


def grid_size(radius: float) -> float:
    """The grid cell for searches within ``radius``. Cells much smaller than a polygon would copy its box into many cells."""
    return float(max(radius, MIN_CELL_M))


def _cell(v, size: float):
    return F.floor(v / F.lit(size)).cast("long")


def box_cells(boxes: DataFrame, size: float | Column, widened: float | Column = 0.0) -> DataFrame:
    """Each box once per grid cell that it touches once widened on all sides."""
    along = lambda low, high: F.explode(F.sequence(_cell(F.col(low) - widened, size), _cell(F.col(high) + widened, size)))
    return boxes.withColumn("cx", along("min_x", "max_x")).withColumn("cy", along("min_y", "max_y"))


def segment_cells(segs: DataFrame, size: float | Column, radius: float) -> DataFrame:
    """Each segment once per cell that any point within ``radius`` of it may touch.

    The segment is cut into pieces no longer than a cell; each piece's box,
    widened by the radius, names its cells, and repeats are removed per row.
    """
    length = F.hypot(F.col("bx") - F.col("ax"), F.col("by") - F.col("ay"))
    pieces = F.greatest(F.lit(1), F.ceil(length / F.lit(size)).cast("int"))

    def piece_cells(i):
        t0 = i / pieces
        t1 = (i + 1) / pieces
        px0 = F.col("ax") + (F.col("bx") - F.col("ax")) * t0
        px1 = F.col("ax") + (F.col("bx") - F.col("ax")) * t1
        py0 = F.col("ay") + (F.col("by") - F.col("ay")) * t0
        py1 = F.col("ay") + (F.col("by") - F.col("ay")) * t1
        cx0, cx1 = _cell(F.least(px0, px1) - radius, size), _cell(F.greatest(px0, px1) + radius, size)
        cy0, cy1 = _cell(F.least(py0, py1) - radius, size), _cell(F.greatest(py0, py1) + radius, size)
        return F.flatten(
            F.transform(F.sequence(cx0, cx1), lambda cx: F.transform(F.sequence(cy0, cy1), lambda cy: F.struct(cx.alias("cx"), cy.alias("cy"))))
        )

    cells = F.array_distinct(F.flatten(F.transform(F.sequence(F.lit(0), pieces - 1), piece_cells)))
    return segs.withColumn("_c", F.explode(cells)).withColumn("cx", F.col("_c.cx")).withColumn("cy", F.col("_c.cy")).drop("_c")


def _distance_bounds() -> tuple[Column, Column]:
    """The least and the greatest distance that a segment can have from the polygon in a box.

    A box and a segment are at least as far apart as they are along an axis or across the segment. No point of a polygon is
    further from its box's centre than half the box's diagonal, which bounds its distance from above.
    """
    sax, say, sbx, sby = [F.col(c) for c in ("sax", "say", "sbx", "sby")]
    width, height = F.col("max_x") - F.col("min_x"), F.col("max_y") - F.col("min_y")
    x, y = (F.col("min_x") + F.col("max_x")) / 2, (F.col("min_y") + F.col("max_y")) / 2
    apart = [F.greatest(F.col(f"min_{c}") - F.greatest(a, b), F.least(a, b) - F.col(f"max_{c}"), F.lit(0.0))
             for c, a, b in (("x", sax, sbx), ("y", say, sby))]
    dx, dy = sbx - sax, sby - say
    across = F.try_divide(F.abs((x - sax) * dy - (y - say) * dx) - (width * F.abs(dy) + height * F.abs(dx)) / 2, F.hypot(dx, dy))
    return F.greatest(F.hypot(*apart), across), point_segment_distance(x, y, sax, say, sbx, sby) + F.hypot(width, height) / 2


def measured(pairs: DataFrame, edges: DataFrame, lkey: str, rkey: str, nearest: bool, radius: float = math.inf) -> DataFrame:
    """Exact distances of the (polygon box, line segment) pairs that can still matter: ``lkey, rkey, distance_m``.

    With ``nearest``, only segments that may be a polygon's nearest stay. ``pairs`` may have a column ``reach``, a distance
    that bounds the search of each polygon, and :data:`TILE`, by which they are narrowed down where they lie. Edges are joined after that. A line part inside a polygon is found by its first
    vertex, from which a ray crosses the polygon's edges an odd number of times.
    """
    ends = [F.col(c) for c in ("sax", "say", "sbx", "sby")]
    least, most = _distance_bounds()
    tile, pair = [c for c in TILE if c in pairs.columns], [lkey, rkey, "part_no", "edge_no"]
    pairs = pairs.where(least <= (F.col("reach") if "reach" in pairs.columns else F.lit(radius))).select(
        *tile, *pair, "sax", "say", "sbx", "sby", least.alias("_least"), most.alias("_most"))
    if tile:
        pairs = pairs.dropDuplicates([*tile, *pair])
    by_polygon = Window.partitionBy(lkey)
    if nearest:
        pairs = pairs.withColumn("_bound", F.min("_most").over(Window.partitionBy(*tile, lkey))).where(F.col("_least") <= F.col("_bound"))
    if tile or not nearest:
        pairs = pairs.drop(*tile, "_least", "_most", "_bound").repartition(lkey)
    # All that follows is grouped by polygon already, so only the edges move.
    pairs = pairs.dropDuplicates(pair).drop("_least", "_most", "_bound")
    sides = [F.col(c) for c in ("ax", "ay", "bx", "by")]
    per_segment = pairs.join(edges.select(lkey, "ax", "ay", "bx", "by").hint("merge"), lkey).groupBy(*pair).agg(
        F.min(segment_distance(*sides, *ends)).alias("d"),
        F.sum(ray_crosses(F.col("sax"), F.col("say"), *sides)).alias("crossings"))
    inside = (F.col("edge_no") == 0) & (F.col("crossings") % 2 == 1)
    out = per_segment.groupBy(lkey, rkey).agg(F.min(F.when(inside, 0.0).otherwise(F.col("d"))).alias("distance_m")).where(
        F.col("distance_m") <= radius)
    if nearest:
        out = out.withColumn("_m", F.min("distance_m").over(by_polygon)).where(F.col("distance_m") == F.col("_m")).drop("_m")
    return out


def segment_columns(segs: DataFrame, rkey: str, cell: Sequence[str] = ("cx", "cy")) -> DataFrame:
    return segs.select(rkey, "part_no", "edge_no", *cell, *[F.col(c).alias("s" + c) for c in ("ax", "ay", "bx", "by")])


def all_within(
    edges: DataFrame,
    boxes: DataFrame,
    segs: DataFrame,
    max_distance: float,
    lkey: str = "parcel_key",
    rkey: str = "line_key",
    cell_size: float | None = None,
    nearest: bool = False,
) -> DataFrame:
    """Every (polygon, line) whose distance is at most ``max_distance``.

    ``edges`` and ``boxes`` describe polygons (see :func:`polygon_edges` and
    :func:`polygon_boxes`), ``segs`` the lines (:func:`line_segments`), all in
    the same metric CRS. Output: ``lkey, rkey, distance_m``.
    """
    r = float(max_distance)
    size = float(cell_size or grid_size(r))
    tile = TILE_CELLS * max(size, r)
    tiled = lambda df: df.withColumnsRenamed(dict(zip(("cx", "cy"), TILE))).repartition(*TILE)
    boxes, segs = tiled(box_cells(boxes, tile)), tiled(segment_cells(segs, tile, r + BOX_PAD_M))
    sizes = [size]
    if nearest and r >= size / 2:
        sizes.append(size / 2)
        boxes = _with_reach(boxes, segment_columns(segment_cells(segs, size / 2, 0.0), rkey, [*TILE, "cx", "cy"]), size / 2, lkey, r)
    else:
        boxes = boxes.select(*TILE, lkey, *BOX, F.lit(r).alias("reach"))
    # Short searches take the smaller cells.
    boxes = boxes.withColumn("size", F.when(F.col("reach") <= sizes[-1], F.lit(sizes[-1])).otherwise(F.lit(size)))
    wide = box_cells(boxes, F.col("size"), F.col("reach"))
    cells = [*TILE, "size", "cx", "cy"]
    lines = segment_columns(segment_cells(segs.withColumn("size", F.explode(F.array(*map(F.lit, sizes)))), F.col("size"), 0.0), rkey, cells)
    # Merged: rows are copied to cells after Spark has guessed a side's size, so a broadcast could be any size.
    pairs = wide.join(lines.hint("merge"), cells)
    return stored(measured(pairs, edges, lkey, rkey, nearest, r), "near-lines", IN_TILES)


def _with_reach(boxes: DataFrame, lines: DataFrame, size: float, lkey: str, radius: float) -> DataFrame:
    """``boxes`` with ``reach``: how far away each polygon's nearest line can be at most, judged by the lines in its own cells."""
    tile = [c for c in TILE if c in boxes.columns]
    met = box_cells(boxes, size).join(lines.hint("merge"), [*tile, "cx", "cy"], "left")
    ends = [F.col(c) for c in ("sax", "say", "sbx", "sby")]
    # Vertices are rounded, by far less than the pad.
    to_vertices = [point_segment_distance(F.col("min_x") + F.col(x), F.col("min_y") + F.col(y), *ends) + BOX_PAD_M
                   for x, y in VERTICES if x in boxes.columns]
    nearest = F.least(F.min(_distance_bounds()[1]), *map(F.min, to_vertices), F.lit(radius))
    return met.groupBy(*tile, lkey, *BOX).agg(nearest.alias("reach"))


def nearest_within(
    edges: DataFrame,
    boxes: DataFrame,
    segs: DataFrame,
    max_distance: float,
    lkey: str = "parcel_key",
    rkey: str = "line_key",
    cell_size: float | None = None,
) -> DataFrame:
    """The rows of :func:`all_within` at each polygon's minimum distance, ties included."""
    return all_within(edges, boxes, segs, max_distance, lkey, rkey, cell_size, nearest=True)


def _coarse(df: DataFrame, level, spread: int) -> DataFrame:
    """Each cell under its coarser cell ``gx, gy`` at ``level`` (sides doubled that often), and those up to ``spread`` around it."""
    around = F.sequence(F.lit(-spread), F.lit(spread))
    return df.withColumn("level", level).withColumn("_i", F.explode(around)).withColumn("_j", F.explode(around)).withColumns({
        "gx": F.expr("shiftright(cx, level) + _i"), "gy": F.expr("shiftright(cy, level) + _j")}).drop("_i", "_j")


def _cells_in_reach(polygon_cells: DataFrame, line_cells: DataFrame, levels: int) -> DataFrame:
    """The line cells that may hold the line nearest to some point of each polygon cell: ``cx, cy, lx, ly``.

    ``line_cells`` has ``cx, cy, holds``: whether a point of a line is sure to lie there. Both sides are cells, far fewer
    than polygons or segments. A few line cells kept for each coarser cell give every polygon cell a bound on its
    distance; the cells within that bound then meet on coarser cells as wide as the bound.
    """
    every_level = F.explode(F.sequence(F.lit(0), F.lit(levels)))
    dx, dy = F.abs(F.col("lx") - F.col("cx")), F.abs(F.col("ly") - F.col("cy"))
    least = F.hypot(F.greatest(dx - 1, F.lit(0)), F.greatest(dy - 1, F.lit(0)))
    most = F.hypot(dx + 1, dy + 1)
    few = _coarse(line_cells.where("holds"), every_level, 0).groupBy("level", "gx", "gy").agg(
        F.array_distinct(F.array(F.min(F.struct("cx", "cy")), F.max(F.struct("cx", "cy")))).alias("few"))
    few = few.select("level", "gx", "gy", F.explode("few").alias("l")).select(
        "level", "gx", "gy", F.col("l.cx").alias("lx"), F.col("l.cy").alias("ly"))
    bound = _coarse(polygon_cells, every_level, 1).join(few.hint("merge"), ["level", "gx", "gy"]).groupBy("cx", "cy").agg(F.min(most).alias("reach"))
    wide = _coarse(bound, F.ceil(F.log2("reach")).cast("int"), 1)
    lines = _coarse(line_cells, F.explode(F.sequence(F.lit(0), F.lit(levels + 3))), 0).select(
        "level", "gx", "gy", F.col("cx").alias("lx"), F.col("cy").alias("ly"), "holds")
    met = wide.join(lines.hint("merge"), ["level", "gx", "gy"]).where(least <= F.col("reach"))
    met = met.withColumn("reach", F.min(F.when(F.col("holds"), most)).over(Window.partitionBy("cx", "cy")))
    return met.where(least <= F.col("reach")).select("cx", "cy", "lx", "ly")


def nearest_join(
    spark: SparkSession,
    edges: DataFrame,
    boxes: DataFrame,
    segs: DataFrame,
    lkey: str = "parcel_key",
    rkey: str = "line_key",
    cell_size: float = 1609.35,
) -> DataFrame:
    """Nearest line at any range for every polygon that has edges; ties kept.

    Polygons with a line within ``cell_size`` are done first. For the others
    the grid keeps one cell size at every range. Cells are matched first, so
    a polygon meets only the segments of cells that may hold its nearest line.

    Output: ``lkey, rkey, distance_m``; polygons with no line at all are absent.
    """
    size = float(cell_size)
    near = nearest_within(edges, boxes, segs, size, lkey, rkey, size)
    polygons = box_cells(boxes.select(lkey, *BOX).join(near.select(lkey).hint("merge"), lkey, "left_anti"), size)
    lines = segment_columns(segment_cells(segs, size, 0.0), rkey)
    # A cell that a segment's box touches may lie beside the segment; the one with its first point doesn't.
    first = (_cell(F.col("sax"), size) == F.col("cx")) & (_cell(F.col("say"), size) == F.col("cy"))
    line_cells = stored(lines.groupBy("cx", "cy").agg(F.max(first).alias("holds")), "line-cells")
    polygon_cells = stored(polygons.select("cx", "cy").distinct(), "polygon-cells")
    ends = polygon_cells.unionByName(line_cells.drop("holds")).agg(
        F.greatest(F.max("cx") - F.min("cx"), F.max("cy") - F.min("cy"))).first()[0]
    levels = int(ends or 0).bit_length()  # at the last level, neighbouring cells cover everything
    reach = stored(_cells_in_reach(polygon_cells, line_cells, levels), "cells-in-reach")
    pairs = polygons.join(reach.hint("merge"), ["cx", "cy"]).drop("cx", "cy").join(
        lines.withColumnsRenamed({"cx": "lx", "cy": "ly"}).hint("merge"), ["lx", "ly"])
    return near.unionByName(measured(pairs, edges, lkey, rkey, nearest=True))
