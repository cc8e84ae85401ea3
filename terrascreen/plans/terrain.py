"""Terrain slope: elevation rasters to slope rasters, regions and polygons.

The DEM is stored as a cell table (``dem_cells``, elevation in metres) with
one metadata row per raster (``dem_meta``). Slope is the unscaled Sobel
gradient magnitude, not an angle or a percentage. Regions group 4-connected
cells of exactly equal slope and become polygons with the slope value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terrascreen.functions.planar import point_segment_distance, ray_crosses
from terrascreen.functions.projection import central_meridian, utm_to_lonlat, utm_zone_of, with_utm
from terrascreen.functions.wkt import bounds
from terrascreen.operators.geometry import explode_edges
from terrascreen.operators.raster import (
    grid_cells, mask_nodata, mosaic, region_polygons, region_rings, resample, resample_mean, resampled_meta,
    slope_magnitude as slope_of, slope_regions as regions_of, sobel_gradients as sobel_of,
)
from terrascreen.plans.layers import parcel_layer
from terrascreen.plans.parcels import county_extents_frame
from terrascreen.session import stored
from terrascreen.sources.elevation_tiles import cells_of_windows, open_tiles, save_tiles
from terrascreen.sources.tables import read_table

# Coarse degree grid used to pair boxes (extents, parcels) with rasters.
PAIRING_CELL_DEG = 0.25
# Slopes under these bounds are gentle and moderate ground.
GENTLE_BELOW, MODERATE_BELOW = 40, 100


def _meta(spark, base_dir):
    return read_table(spark, base_dir, "dem_meta")


def _cells(spark, base_dir):
    return read_table(spark, base_dir, "dem_cells")


def placed_cells(cells: DataFrame, meta: DataFrame) -> DataFrame:
    """Cells of known rasters inside their grid, one row per position.

    Repeated positions are exact copies of each other, so one is kept.
    """
    return _in_grid(cells, meta).dropDuplicates(["raster_id", "row_idx", "col_idx"])


def _in_grid(cells, meta):
    j = cells.join(meta.select("raster_id", "width", "height"), "raster_id").where(
        (F.col("row_idx") >= 0) & (F.col("row_idx") < F.col("height"))
        & (F.col("col_idx") >= 0) & (F.col("col_idx") < F.col("width")))
    return j.drop("width", "height")


def masked(spark, base_dir) -> DataFrame:
    meta = _meta(spark, base_dir)
    return mask_nodata(placed_cells(_cells(spark, base_dir), meta), meta)


def slope_input(cells: DataFrame, meta: DataFrame) -> DataFrame:
    """Masked cells inside their grid. Copies of a position may stay, since the slope of a tile takes either."""
    return mask_nodata(_in_grid(cells, meta), meta)


# ---- checks ------------------------------------------------------------------------

def dem_nodata_mask(spark: SparkSession, base_dir: str) -> DataFrame:
    """Elevation as double with nodata as null, for cells of known rasters."""
    return mask_nodata(_cells(spark, base_dir), _meta(spark, base_dir))


def dem_tile_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per raster: cell count, expected and missing positions, out-of-range and nodata rows, elevation range."""
    meta = _meta(spark, base_dir)
    c = _cells(spark, base_dir).join(meta.select("raster_id", "width", "height", "nodata"), "raster_id")
    in_range = (F.col("row_idx") >= 0) & (F.col("row_idx") < F.col("height")) & (F.col("col_idx") >= 0) & (F.col("col_idx") < F.col("width"))
    is_nodata = F.coalesce(F.col("elevation").cast("double") == F.col("nodata"), F.lit(False))
    agg = c.groupBy("raster_id").agg(
        F.count("*").alias("cells"),
        F.count_distinct(F.when(in_range, F.struct("row_idx", "col_idx"))).alias("_present"),
        F.count_if(~in_range).alias("out_of_range"),
        F.count_if(is_nodata).alias("nodata"),
        F.min(F.when(~is_nodata, F.col("elevation").cast("double"))).alias("min_elev"),
        F.max(F.when(~is_nodata, F.col("elevation").cast("double"))).alias("max_elev"),
        F.avg(F.when(~is_nodata, F.col("elevation").cast("double"))).alias("mean_elev"),
    )
    out = meta.select("raster_id", (F.col("width").cast("long") * F.col("height")).alias("expected")).join(agg, "raster_id", "left")
    return out.select(
        "raster_id", F.coalesce("cells", F.lit(0)).cast("long").alias("cells"), "expected",
        (F.col("expected") - F.coalesce("_present", F.lit(0))).alias("missing"),
        F.coalesce("out_of_range", F.lit(0)).cast("long").alias("out_of_range"),
        F.coalesce("nodata", F.lit(0)).cast("long").alias("nodata"),
        "min_elev", "max_elev", "mean_elev",
    )


def cell_problems(cells: DataFrame, meta: DataFrame) -> DataFrame:
    """Positions that cannot be placed: unknown raster, outside the grid, or repeated."""
    pos = cells.groupBy("raster_id", "row_idx", "col_idx").agg(F.count("*").alias("copies"))
    j = pos.join(meta.select("raster_id", "width", "height"), "raster_id", "left")
    problem = (
        F.when(F.col("width").isNull(), F.lit("unknown_raster"))
        .when((F.col("row_idx") < 0) | (F.col("row_idx") >= F.col("height"))
              | (F.col("col_idx") < 0) | (F.col("col_idx") >= F.col("width")), F.lit("out_of_range"))
        .when(F.col("copies") > 1, F.lit("repeated"))
    )
    return j.select("raster_id", "row_idx", "col_idx", problem.alias("problem"), "copies").where(F.col("problem").isNotNull())


def dem_cell_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine the cells that cannot be placed, store the others as their own table, and list the quarantine."""
    from terrascreen.plans.crm import scratch_path

    path = scratch_path(spark, "checked-cells")
    placed = quarantine_cells(_cells(spark, base_dir), _meta(spark, base_dir), f"{path}/quarantine")
    placed.write.parquet(f"{path}/cells")
    return spark.read.parquet(f"{path}/quarantine")


def quarantine_cells(cells: DataFrame, meta: DataFrame, quarantine_path: str) -> DataFrame:
    """Write problem positions to their own table and return the placeable cells."""
    cell_problems(cells, meta).write.parquet(quarantine_path)
    return placed_cells(cells, meta)


# ---- slope -------------------------------------------------------------------------

def sobel_gradients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sobel row and column derivatives of every raster, nodata masked first."""
    meta = _meta(spark, base_dir)
    return sobel_of(slope_input(_cells(spark, base_dir), meta), meta)


def slope_magnitude(spark: SparkSession, base_dir: str) -> DataFrame:
    """Slope raster (float32 gradient magnitude) for every raster."""
    return slope_of(sobel_gradients(spark, base_dir))


def slope_class_area(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each raster's non-null slope cells in the flat, gentle, moderate and steep classes."""
    s = slope_magnitude(spark, base_dir).where(F.col("slope").isNotNull())
    cls = (F.when(F.col("slope") < 10, "flat").when(F.col("slope") < GENTLE_BELOW, "gentle")
           .when(F.col("slope") < MODERATE_BELOW, "moderate").otherwise("steep"))
    agg = s.groupBy("raster_id", cls.alias("slope_class")).agg(F.count("*").alias("cells"))
    w = Window.partitionBy("raster_id")
    return agg.withColumn("share", F.col("cells") / F.sum("cells").over(w))


def slope_regions(spark: SparkSession, base_dir: str) -> DataFrame:
    """4-connected regions of equal slope in every slope raster."""
    meta = _meta(spark, base_dir)
    return regions_of(spark, slope_input(_cells(spark, base_dir), meta), meta)


def slope_polygons(spark: SparkSession, base_dir: str) -> DataFrame:
    """One polygon per slope region with its value, cell count, area, holes and bounds; its rings are stored as a table."""
    from terrascreen.plans.crm import scratch_path

    meta = _meta(spark, base_dir)
    regions = stored(slope_regions(spark, base_dir), "slope-regions")
    region_rings(regions, meta).write.parquet(scratch_path(spark, "slope-rings"))
    return region_polygons(regions, meta)


def elevation_mosaic(spark: SparkSession, base_dir: str, step: float = 1 / 3600) -> DataFrame:
    """All elevation rasters as one seamless grid, where they overlap their mean."""
    meta = _meta(spark, base_dir)
    return mosaic(slope_input(_cells(spark, base_dir), meta), meta, step)


def dem_resample(spark: SparkSession, base_dir: str, factor: int = 2) -> DataFrame:
    """Coarsen every raster by an integer factor, averaging each block's non-null cells."""
    return resample_mean(masked(spark, base_dir), _meta(spark, base_dir), factor)


# ---- extents and clips -------------------------------------------------------------

def _pair_boxes_with_rasters(boxes: DataFrame, key: str, meta: DataFrame) -> DataFrame:
    """(key, raster) pairs whose degree boxes touch, through a coarse grid equi-join."""
    g = PAIRING_CELL_DEG

    def cells(df, x0, x1, y0, y1):
        return df.withColumn("gx", F.explode(F.sequence(F.floor(x0 / g), F.floor(x1 / g)))).withColumn(
            "gy", F.explode(F.sequence(F.floor(y0 / g), F.floor(y1 / g))))

    rm = meta.select(
        "raster_id",
        F.least(F.col("origin_x"), F.col("origin_x") + F.col("width") * F.col("step_x")).alias("rx0"),
        F.greatest(F.col("origin_x"), F.col("origin_x") + F.col("width") * F.col("step_x")).alias("rx1"),
        F.least(F.col("origin_y"), F.col("origin_y") + F.col("height") * F.col("step_y")).alias("ry0"),
        F.greatest(F.col("origin_y"), F.col("origin_y") + F.col("height") * F.col("step_y")).alias("ry1"),
    )
    rc = cells(rm, F.col("rx0"), F.col("rx1"), F.col("ry0"), F.col("ry1")).select("raster_id", "gx", "gy")
    bc = cells(boxes, F.col("min_x"), F.col("max_x"), F.col("min_y"), F.col("max_y")).select(key, "gx", "gy")
    return bc.join(rc, ["gx", "gy"]).select(key, "raster_id").distinct()


def clip_windows(boxes: DataFrame, key: str, meta: DataFrame) -> DataFrame:
    """Index window ``r0..r1, c0..c1`` of each raster cell whose closed box meets each closed box."""
    pairs = _pair_boxes_with_rasters(boxes, key, meta).join(boxes, key).join(meta, "raster_id")
    ox, oy, sx, sy = F.col("origin_x"), F.col("origin_y"), F.col("step_x"), F.col("step_y")
    # One cell of slack either way; the exact closed-box test follows.
    c0 = F.greatest(F.floor((F.col("min_x") - ox) / sx) - 1, F.lit(0))
    c1 = F.least(F.floor((F.col("max_x") - ox) / sx) + 1, F.col("width") - 1)
    r0 = F.greatest(F.floor((F.col("max_y") - oy) / sy) - 1, F.lit(0))
    r1 = F.least(F.floor((F.col("min_y") - oy) / sy) + 1, F.col("height") - 1)

    def meets_x(c):
        return (ox + c * sx <= F.col("max_x")) & (ox + (c + 1) * sx >= F.col("min_x"))

    def meets_y(r):
        return (oy + (r + 1) * sy <= F.col("max_y")) & (oy + r * sy >= F.col("min_y"))

    w = pairs.select(key, "raster_id", *[F.col(c) for c in meta.columns if c != "raster_id"],
                     "min_x", "min_y", "max_x", "max_y",
                     c0.cast("int").alias("c0"), c1.cast("int").alias("c1"),
                     r0.cast("int").alias("r0"), r1.cast("int").alias("r1"))
    cols = F.filter(F.sequence("c0", "c1"), meets_x)
    rows = F.filter(F.sequence("r0", "r1"), meets_y)
    w = w.where(F.col("c0") <= F.col("c1")).where(F.col("r0") <= F.col("r1"))
    w = w.withColumns({"cc": cols, "rr": rows}).where((F.size("cc") > 0) & (F.size("rr") > 0))
    return w.select(key, "raster_id", F.array_min("rr").alias("r0"), F.array_max("rr").alias("r1"),
                    F.array_min("cc").alias("c0"), F.array_max("cc").alias("c1"))


def _extents(spark, base_dir) -> DataFrame:
    return county_extents_frame(parcel_layer(read_table(spark, base_dir, "parcels")))


def cells_in_windows(cells: DataFrame, windows: DataFrame, key: str) -> DataFrame:
    """Cells inside each window; rows are exploded so the join key is (raster, row)."""
    rows = windows.select(key, "raster_id", "c0", "c1", F.explode(F.sequence("r0", "r1")).alias("row_idx"))
    # Merged: the few windows become a row for each raster row only after Spark has guessed their size.
    return rows.hint("merge").join(cells, ["raster_id", "row_idx"]).where(
        (F.col("col_idx") >= F.col("c0")) & (F.col("col_idx") <= F.col("c1"))).drop("c0", "c1")


def clip_elevation(spark: SparkSession, tiles_path: str, meta: DataFrame, box: tuple[float, float, float, float]) -> DataFrame:
    """``raster_id, row_idx, col_idx, elevation`` of the stored cells that meet one box; only tiles at the box are read.

    ``box`` is the smallest and largest longitude, then latitude; ``tiles_path`` is a folder of ``elevation_tiles.save_tiles``.
    """
    one = spark.range(1).select(F.lit("box").alias("box"), *[F.lit(v).alias(n) for v, n in zip(box, ("min_x", "max_x", "min_y", "max_y"), strict=True)])
    return cells_of_windows(open_tiles(spark, tiles_path, box), clip_windows(one, "box", meta), "box").drop("box")


def dem_for_extent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Elevation cells overlapping each county's parcel extent (nodata kept), cut from stored tiles."""
    from terrascreen.plans.crm import scratch_path

    meta, cells, path = _meta(spark, base_dir), _cells(spark, base_dir), scratch_path(spark, "elevation-tiles")
    save_tiles(cells, meta, path)
    windows = clip_windows(_extents(spark, base_dir), "county_id", meta)
    got = cells_of_windows(open_tiles(spark, path), windows, "county_id")
    return got.withColumn("elevation", F.col("elevation").cast(cells.schema["elevation"].dataType))


def clip_rasters(cells: DataFrame, meta: DataFrame, windows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Cut each window out as its own raster, keyed ``<key>|<raster_id>``.

    The clip edge becomes the raster edge, so the stencil clamps there.
    """
    new_id = F.concat_ws("|", F.col(key), F.col("raster_id"))
    m = windows.join(meta, "raster_id").select(
        new_id.alias("clip_id"), key, "raster_id",
        (F.col("c1") - F.col("c0") + 1).alias("width"), (F.col("r1") - F.col("r0") + 1).alias("height"),
        "srid", "nodata",
        (F.col("origin_x") + F.col("c0") * F.col("step_x")).alias("origin_x"),
        (F.col("origin_y") + F.col("r0") * F.col("step_y")).alias("origin_y"),
        "step_x", "step_y", "r0", "c0")
    c = cells_in_windows(cells, windows, key).join(
        m.select(key, "raster_id", "clip_id", F.col("r0").alias("_r0"), F.col("c0").alias("_c0")), [key, "raster_id"])
    c = c.select(F.col("clip_id").alias("raster_id"), (F.col("row_idx") - F.col("_r0")).alias("row_idx"),
                 (F.col("col_idx") - F.col("_c0")).alias("col_idx"), *[x for x in c.columns if x in ("value", "elevation")])
    meta_out = m.select(F.col("clip_id").alias("raster_id"), "width", "height", "srid", "nodata",
                        "origin_x", "origin_y", "step_x", "step_y", key, F.col("raster_id").alias("source_raster"))
    return c, meta_out


def _polygons_with_source(spark, cells, meta) -> DataFrame:
    # Stored once: the polygon figures read the labelled cells twice.
    return region_polygons(stored(regions_of(spark, cells, meta), "slope-regions"), meta)


def _clip_once(cells: DataFrame, meta: DataFrame, windows: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Clips of the counties' windows, each different window of a raster once, and the counties of each clip.

    Most rasters lie whole within the extents of many counties, which then share one clip.
    """
    named = windows.withColumn("window", F.concat_ws("-", "r0", "r1", "c0", "c1"))
    clip_cells, clip_meta = clip_rasters(cells, meta, named.drop("county_id").distinct(), "window")
    of = named.select(F.concat_ws("|", "window", "raster_id").alias("raster_id"), "county_id", F.col("raster_id").alias("source_raster"))
    return clip_cells, clip_meta.select(*grid_meta_cols()), of


def _for_counties(polygons: DataFrame, of: DataFrame) -> DataFrame:
    """The polygons of each clip for every county that it belongs to, as raster ``<county_id>|<raster_id>``."""
    return polygons.join(of, "raster_id").withColumn("raster_id", F.concat_ws("|", "county_id", "source_raster"))


def terrain_slope(spark: SparkSession, base_dir: str) -> DataFrame:
    """Slope polygons over each county's parcel extent: clip, mask, gradient, regions, polygons."""
    meta = _meta(spark, base_dir)
    windows = stored(clip_windows(_extents(spark, base_dir), "county_id", meta), "clip-windows")
    clip_cells, clip_meta, of = _clip_once(slope_input(_cells(spark, base_dir), meta), meta, windows)
    return _for_counties(_polygons_with_source(spark, clip_cells, clip_meta), of)


def grid_meta_cols():
    return ["raster_id", "width", "height", "srid", "nodata", "origin_x", "origin_y", "step_x", "step_y"]


# ---- warps -------------------------------------------------------------------------

def warp_to_utm(cells: DataFrame, meta: DataFrame, srid: int = 26917, cell_size: float = 30.0) -> tuple[DataFrame, DataFrame]:
    """Warp degree rasters to a UTM grid of ``cell_size`` metres, nearest source cell.

    The target grid covers the projected corners of each raster and, where it
    straddles the central meridian, the points there, which lie further south. Every
    target centre is taken back to degrees and matched to the source cell
    that contains it with an equi-join on (raster, row, col); centres
    outside the source give null.
    """
    corners = meta.select(
        "raster_id", "width", "height", "origin_x", "origin_y", "step_x", "step_y",
        F.col("origin_x").alias("x0"), (F.col("origin_x") + F.col("width") * F.col("step_x")).alias("x1"),
        F.col("origin_y").alias("y0"), (F.col("origin_y") + F.col("height") * F.col("step_y")).alias("y1"))
    middle = F.lit(central_meridian(utm_zone_of(srid)[0]))
    corners = corners.withColumn("xm", F.least(F.greatest(middle, F.least("x0", "x1")), F.greatest("x0", "x1")))
    pts = [(x, y) for x in ("x0", "xm", "x1") for y in ("y0", "y1")]
    corners = with_utm(corners, [(x, y, f"_e{i}", f"_n{i}") for i, (x, y) in enumerate(pts)], srid)
    es = [F.col(f"_e{i}") for i in range(len(pts))]
    ns = [F.col(f"_n{i}") for i in range(len(pts))]
    size = float(cell_size)
    tmeta = corners.select(
        "raster_id",
        F.ceil((F.greatest(*es) - F.least(*es)) / size).cast("int").alias("width"),
        F.ceil((F.greatest(*ns) - F.least(*ns)) / size).cast("int").alias("height"),
        F.lit(srid).alias("srid"),
        F.lit(None).cast("double").alias("nodata"),
        F.least(*es).alias("origin_x"), F.greatest(*ns).alias("origin_y"),
        F.lit(size).alias("step_x"), F.lit(-size).alias("step_y"))
    grid = grid_cells(tmeta).join(tmeta.select("raster_id", "origin_x", "origin_y"), "raster_id")
    cx = F.col("origin_x") + (F.col("col_idx") + 0.5) * size
    cy = F.col("origin_y") - (F.col("row_idx") + 0.5) * size
    lon, lat = utm_to_lonlat(cx, cy, srid)
    back = grid.select("raster_id", "row_idx", "col_idx", lon.alias("lon"), lat.alias("lat")).join(
        meta.select("raster_id", F.col("origin_x").alias("sox"), F.col("origin_y").alias("soy"),
                    F.col("step_x").alias("ssx"), F.col("step_y").alias("ssy")), "raster_id")
    src = back.select(
        "raster_id", "row_idx", "col_idx",
        F.floor((F.col("lat") - F.col("soy")) / F.col("ssy")).cast("int").alias("src_row"),
        F.floor((F.col("lon") - F.col("sox")) / F.col("ssx")).cast("int").alias("src_col"))
    source = cells.select("raster_id", F.col("row_idx").alias("src_row"), F.col("col_idx").alias("src_col"), "value")
    out = src.join(source, ["raster_id", "src_row", "src_col"], "left").select("raster_id", "row_idx", "col_idx", "value")
    return out, tmeta


def dem_reproject(spark: SparkSession, base_dir: str, srid: int = 26917, cell_size: float = 30.0) -> DataFrame:
    """Elevation rasters warped to a UTM grid, nearest source cell, with the target grid's figures."""
    out, tmeta = warp_to_utm(masked(spark, base_dir), _meta(spark, base_dir), srid, cell_size)
    return out.join(tmeta, "raster_id")


def terrain_slope_projected(spark: SparkSession, base_dir: str, srid: int = 26917, cell_size: float = 30.0, factor: int = 2,
                            method: str = "bilinear") -> DataFrame:
    """Terrain slope after warping each county clip to UTM and resampling by ``factor`` (see ``resample`` for methods)."""
    meta = _meta(spark, base_dir)
    windows = stored(clip_windows(_extents(spark, base_dir), "county_id", meta), "clip-windows")
    cells = mask_nodata(placed_cells(_cells(spark, base_dir), meta), meta)
    clip_cells, clip_meta, of = _clip_once(cells, meta, windows)
    warped, wmeta = warp_to_utm(clip_cells, clip_meta, srid, cell_size)
    coarse = resample(warped, wmeta, factor, method)
    cmeta = resampled_meta(wmeta, factor)
    return _for_counties(_polygons_with_source(spark, coarse, cmeta), of)


# ---- slope under parcels -----------------------------------------------------------

def slope_in_parcels(parcels: DataFrame, cells: DataFrame, meta: DataFrame) -> DataFrame:
    """The slope cells whose centres lie strictly inside each parcel, holes excluded: ``parcel_key, slope``.

    Only rasters that meet a parcel have their slope worked out. Where rasters overlap, each one's cells count.
    """
    # Parsed once and stored, since the boxes and the edges both read it.
    layer = stored(parcel_layer(parcels).select("parcel_key", "geom"), "parcel-geometry").where(F.col("geom").isNotNull())
    b = bounds(F.col("geom"))
    boxes = layer.select("parcel_key", b["min_x"].alias("min_x"), b["min_y"].alias("min_y"),
                         b["max_x"].alias("max_x"), b["max_y"].alias("max_y"))
    windows = stored(clip_windows(boxes, "parcel_key", meta), "parcel-windows")
    met = meta.join(windows.select("raster_id").distinct(), "raster_id", "left_semi")
    slope = slope_of(sobel_of(slope_input(cells, met), met)).where(F.col("slope").isNotNull())
    rows = windows.select("parcel_key", "raster_id", "c0", "c1", F.explode(F.sequence("r0", "r1")).alias("row_idx"))
    cand = rows.withColumn("col_idx", F.explode(F.sequence("c0", "c1"))).join(
        meta.select("raster_id", "origin_x", "origin_y", "step_x", "step_y"), "raster_id")
    cand = cand.select(
        "parcel_key", "raster_id", "row_idx", "col_idx",
        (F.col("origin_x") + (F.col("col_idx") + 0.5) * F.col("step_x")).alias("px"),
        (F.col("origin_y") + (F.col("row_idx") + 0.5) * F.col("step_y")).alias("py"))
    edges = explode_edges(layer, "geom", ["parcel_key"]).select("parcel_key", "ax", "ay", "bx", "by")
    ends = [F.col(c) for c in ("px", "py", "ax", "ay", "bx", "by")]
    inside = cand.join(edges, "parcel_key").groupBy("parcel_key", "raster_id", "row_idx", "col_idx").agg(
        F.sum(ray_crosses(*ends)).alias("crossings"), F.min(point_segment_distance(*ends)).alias("edge_d"),
    ).where((F.col("crossings") % 2 == 1) & (F.col("edge_d") > 0))
    return inside.join(slope, ["raster_id", "row_idx", "col_idx"], "left").select("parcel_key", "slope")


def parcel_slope_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per parcel, how steep the ground under it is."""
    inside = slope_in_parcels(read_table(spark, base_dir, "parcels"), _cells(spark, base_dir), _meta(spark, base_dir))
    return inside.groupBy("parcel_key").agg(
        F.count("*").alias("cells"),
        F.count("slope").alias("slope_cells"),
        F.avg(F.col("slope").cast("double")).alias("mean_slope"),
        F.max(F.col("slope").cast("double")).alias("max_slope"),
    )


# ---- coverage ----------------------------------------------------------------------

@F.pandas_udf(T.DoubleType())
def _union_area_in_box(x0, x1, y0, y1, rects):
    """Area of the union of ``rects`` (lists of x0, x1, y0, y1 structs) inside each box."""
    import numpy as np
    import pandas as pd

    out = []
    for bx0, bx1, by0, by1, rs in zip(x0, x1, y0, y1, rects):
        if rs is None or len(rs) == 0:
            out.append(0.0)
            continue
        r = np.array([[min(max(q["x0"], bx0), bx1), min(max(q["x1"], bx0), bx1),
                       min(max(q["y0"], by0), by1), min(max(q["y1"], by0), by1)] for q in rs])
        xs, ys = np.unique(r[:, 0:2]), np.unique(r[:, 2:4])
        mx, my = (xs[:-1] + xs[1:]) / 2.0, (ys[:-1] + ys[1:]) / 2.0
        # Elementary boxes between consecutive rectangle edges are covered whole or not at all.
        cover_x = (r[:, 0][:, None] <= mx[None, :]) & (mx[None, :] <= r[:, 1][:, None])
        cover_y = (r[:, 2][:, None] <= my[None, :]) & (my[None, :] <= r[:, 3][:, None])
        covered = (cover_x[:, :, None] & cover_y[:, None, :]).any(axis=0)
        out.append(float((np.diff(xs)[:, None] * np.diff(ys)[None, :] * covered).sum()))
    return pd.Series(out, dtype="float64")


def _own_area(boxes: DataFrame, cells: DataFrame, meta: DataFrame, also: list[str]) -> DataFrame:
    """``boxes`` with ``own``: the area of each that no cell of a raster with a smaller id covers.

    A box is a cell or a part of one, ``x0, x1, y0, y1``, told apart by its cell and the columns ``also``. Rasters share a
    cell size but not a grid, so what covers a box is found by an index equi-join to at most four cells per smaller raster.
    """
    grids = meta.select("raster_id", "origin_x", "origin_y", "step_x", "step_y",
                        F.col("origin_x").alias("min_x"), (F.col("origin_x") + F.col("width") * F.col("step_x")).alias("max_x"),
                        (F.col("origin_y") + F.col("height") * F.col("step_y")).alias("min_y"), F.col("origin_y").alias("max_y"))
    lower = grids.select(F.col("raster_id").alias("q"), F.col("origin_x").alias("qox"), F.col("origin_y").alias("qoy"),
                         F.col("step_x").alias("qsx"), F.col("step_y").alias("qsy"),
                         *[F.col(c).alias(f"q_{c}") for c in ("min_x", "max_x", "min_y", "max_y")])
    pairs = _pair_boxes_with_rasters(
        grids.select(F.col("raster_id").alias("q"), "min_x", "max_x", "min_y", "max_y"), "q", meta).where(
        F.col("q") < F.col("raster_id")).join(lower, "q")

    def idx(lo, hi, origin, step):
        a = F.floor((lo - origin) / step).cast("int")
        b = F.floor((hi - origin) / step).cast("int")
        return F.sequence(F.least(a, b), F.greatest(a, b))

    key, sides = [*also, "raster_id", "row_idx", "col_idx"], ["x0", "x1", "y0", "y1"]
    meets = (F.col("x0") < F.col("q_max_x")) & (F.col("x1") > F.col("q_min_x")) & (F.col("y0") < F.col("q_max_y")) & (F.col("y1") > F.col("q_min_y"))
    probe = boxes.join(pairs, "raster_id").where(meets).select(
        *key, *sides, "q", F.explode(idx(F.col("x0"), F.col("x1"), F.col("qox"), F.col("qsx"))).alias("qc"),
        idx(F.col("y0"), F.col("y1"), F.col("qoy"), F.col("qsy")).alias("_qr")).withColumn("qr", F.explode("_qr")).drop("_qr")
    other = cells.select(F.col("raster_id").alias("q"), F.col("row_idx").alias("qr"), F.col("col_idx").alias("qc"), F.struct(*sides).alias("rect"))
    taken = probe.join(other, ["q", "qr", "qc"]).groupBy(*key, *sides).agg(F.collect_list("rect").alias("rects")).select(
        *key, _union_area_in_box(*sides, "rects").alias("taken"))
    area = (F.col("x1") - F.col("x0")) * (F.col("y1") - F.col("y0"))
    return boxes.join(taken, key, "left").withColumn("own", area - F.coalesce(F.col("taken"), F.lit(0.0))).drop("taken")


def coverage_of_extents(extents: DataFrame, cells: DataFrame, meta: DataFrame) -> DataFrame:
    """Share of each extent box covered by stored, non-nodata elevation cells.

    Where rasters overlap, a point belongs to the covering raster with the
    smallest id. What each cell has of its own is measured once, whatever
    number of boxes it lies in; only cells that a box cuts are clipped and
    measured again for that box.
    Output: ``county_id, extent_area, covered_area, coverage``.
    """
    extents = stored(extents.select("county_id", "min_x", "max_x", "min_y", "max_y"), "extents")
    grid = meta.select("raster_id", "nodata", "origin_x", "origin_y", "step_x", "step_y")
    ax, ay = F.col("origin_x") + F.col("col_idx") * F.col("step_x"), F.col("origin_y") + F.col("row_idx") * F.col("step_y")
    bx, by = F.col("origin_x") + (F.col("col_idx") + 1) * F.col("step_x"), F.col("origin_y") + (F.col("row_idx") + 1) * F.col("step_y")
    cells = stored(placed_cells(cells, meta).join(grid, "raster_id").where(
        F.nullif(F.col("elevation").cast("double"), F.col("nodata")).isNotNull()).select(
        "raster_id", "row_idx", "col_idx", F.least(ax, bx).alias("x0"), F.greatest(ax, bx).alias("x1"),
        F.least(ay, by).alias("y0"), F.greatest(ay, by).alias("y1")), "covered-cells")
    whole = stored(_own_area(cells, cells, meta, []), "own-areas")

    # The box travels with its windows, so that cells need not move to it.
    box = F.struct("county_id", "min_x", "max_x", "min_y", "max_y").alias("box")
    windows = stored(clip_windows(extents, "county_id", meta).join(extents, "county_id").select(box, "raster_id", "r0", "r1", "c0", "c1"), "windows")
    met = cells_in_windows(whole, windows, "box").select("box.*", "raster_id", "row_idx", "col_idx", "x0", "x1", "y0", "y1", "own")
    inside = (F.col("x0") >= F.col("min_x")) & (F.col("x1") <= F.col("max_x")) & (F.col("y0") >= F.col("min_y")) & (F.col("y1") <= F.col("max_y"))
    cut = met.where(~inside).select(
        "county_id", "raster_id", "row_idx", "col_idx",
        F.greatest("x0", "min_x").alias("x0"), F.least("x1", "max_x").alias("x1"),
        F.greatest("y0", "min_y").alias("y0"), F.least("y1", "max_y").alias("y1")).where("x1 > x0 and y1 > y0")
    areas = [df.groupBy("county_id").agg(F.sum("own").alias("own"))
             for df in (met.where(inside), _own_area(stored(cut, "cut-cells"), cells, meta, ["county_id"]))]
    covered = areas[0].unionByName(areas[1]).groupBy("county_id").agg(F.sum("own").alias("covered_area"))
    ext_area = (F.col("max_x") - F.col("min_x")) * (F.col("max_y") - F.col("min_y"))
    out = extents.select("county_id", ext_area.alias("extent_area")).join(covered, "county_id", "left").withColumn(
        "covered_area", F.coalesce(F.col("covered_area"), F.lit(0.0)))
    return out.select("county_id", "extent_area", "covered_area",
                      F.when(F.col("extent_area") > 0, F.col("covered_area") / F.col("extent_area"))
                      .otherwise(F.lit(0.0)).alias("coverage"))


def dem_coverage_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per county, how much of its parcel extent stored elevation cells cover."""
    return coverage_of_extents(_extents(spark, base_dir), _cells(spark, base_dir), _meta(spark, base_dir))


# ---- files -------------------------------------------------------------------------

def export_slope_geotiffs(spark: SparkSession, cells: DataFrame, meta: DataFrame, path: str) -> DataFrame:
    """Slope of every raster as a float32 GeoTIFF on the input grid, one file per raster.

    The files are written once, now; the returned manifest (``raster_id,
    path, width, height, cells, bytes``) is read back from where it was
    stored, so later actions do not write again.
    """
    from terrascreen.sources.geotiff import write_rasters

    slope = slope_of(sobel_of(slope_input(cells, meta), meta))
    out_meta = meta.withColumn("nodata", F.lit(None).cast("double"))
    manifest_path = f"{path.rstrip('/')}/_manifest"
    write_rasters(slope, out_meta, path, value_col="slope", dtype="float32").write.parquet(manifest_path)
    return spark.read.parquet(manifest_path)


def slope_geotiff_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the slope of every elevation raster as GeoTIFF files and list them."""
    from terrascreen.plans.crm import scratch_path

    return export_slope_geotiffs(spark, _cells(spark, base_dir), _meta(spark, base_dir), scratch_path(spark, "slope_geotiff"))


def export_slope_shapefiles(spark: SparkSession, cells: DataFrame, meta: DataFrame, path: str) -> DataFrame:
    """Slope polygons of every raster as one Shapefile per raster, in the raster's CRS, with a ``.prj``.

    Fields: ``raster_id``, ``region_id`` and ``slope_value`` (stored as
    ``slope_valu``, the ten-character limit). Returns the stored manifest.
    """
    from terrascreen.sources.shapefile import write_shapefiles

    regions = stored(regions_of(spark, slope_input(cells, meta), meta), "slope-regions")
    rings = region_rings(regions, meta).join(
        regions.groupBy("raster_id", "region_id").agg(F.first("slope").cast("double").alias("slope_value")),
        ["raster_id", "region_id"])
    srids = [r[0] for r in meta.select("srid").distinct().collect()]
    if len(srids) > 1:
        raise ValueError(f"rasters in several CRSs ({srids}); export them separately")
    layer = rings.withColumn("export_path", F.concat(F.lit("slope/"), F.col("raster_id"), F.lit("_slope.shp")))
    manifest = write_shapefiles(layer, path, "export_path", srid=int(srids[0]) if srids else 4326,
                                attributes=["raster_id", "region_id", "slope_value"])
    manifest.write.parquet(f"{path.rstrip('/')}/_slope_manifest")
    return spark.read.parquet(f"{path.rstrip('/')}/_slope_manifest")


# DuckDB SQL stating the expected nodata mask, over the dem_cells and dem_meta tables.
DEM_NODATA_MASK_SQL = """
SELECT c.raster_id, c.row_idx, c.col_idx,
       CASE WHEN CAST(c.elevation AS DOUBLE) = m.nodata THEN NULL ELSE CAST(c.elevation AS DOUBLE) END AS value
FROM dem_cells c JOIN dem_meta m ON c.raster_id = m.raster_id
"""
