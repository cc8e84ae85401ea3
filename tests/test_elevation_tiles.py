"""Elevation tiles: the same cells as a plain filter, and clips that open no other tiles."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from terrascreen.operators.raster import mask_nodata
from terrascreen.plans.parcels import county_extents
from terrascreen.plans.terrain import cells_in_windows, clip_elevation, clip_windows, dem_for_extent, dem_tile_stats, placed_cells
from terrascreen.sources.elevation_tiles import cells_of_windows, open_tiles, save_tiles
from terrascreen.sources.tables import read_table

META = "raster_id string, width int, height int, srid int, nodata double, origin_x double, origin_y double, step_x double, step_y double"


def _same(a, b):
    assert a.count() == b.count() and a.exceptAll(b.select(*a.columns)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_extents_get_the_cells_of_a_plain_join(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    meta, cells = read_table(spark, base, "dem_meta"), read_table(spark, base, "dem_cells")
    want = cells_in_windows(placed_cells(cells, meta), clip_windows(county_extents(spark, base), "county_id", meta), "county_id")
    _same(dem_for_extent(spark, base), want)


def test_a_clip_reads_only_the_tiles_it_touches(spark, tmp_path):
    # Two rasters ten degrees apart, in tiles of 4 x 4 cells.
    meta = spark.createDataFrame([("near", 10, 9, 4326, None, -81.0, 35.0, 0.1, -0.1), ("far", 10, 9, 4326, None, -71.0, 35.0, 0.1, -0.1)], META)
    cells = meta.select("raster_id", F.explode(F.sequence(F.lit(0), F.lit(8))).alias("row_idx")).withColumn(
        "col_idx", F.explode(F.sequence(F.lit(0), F.lit(9)))).withColumn("elevation", (F.col("row_idx") * 10 + F.col("col_idx")).cast("smallint"))
    path = f"{tmp_path}/tiles"
    save_tiles(cells.unionByName(cells.limit(5)), meta, path, tile=4)
    assert open_tiles(spark, path).count() == 2 * 9
    box = (-80.75, -80.55, 34.35, 34.65)
    assert open_tiles(spark, path, box).count() == 4
    for file in glob.glob(f"{path}/tiles/lon=-7*/**/*.parquet", recursive=True):
        with open(file, "wb") as f:
            f.write(b"made unreadable by the test")
    window = spark.createDataFrame([("w", "near", 3, 6, 2, 4)], "k string, raster_id string, r0 int, r1 int, c0 int, c1 int")
    got = cells_of_windows(open_tiles(spark, path, box), window, "k", tile=4).collect()
    assert {(r.row_idx, r.col_idx, r.elevation) for r in got} == {(r, c, 10.0 * r + c) for r in (3, 4, 5, 6) for c in (2, 3, 4)}


def test_clip_of_one_county(spark, data_dir, tmp_path):
    base = os.path.join(data_dir, "sf0.01")
    meta = read_table(spark, base, "dem_meta")
    save_tiles(read_table(spark, base, "dem_cells"), meta, f"{tmp_path}/t")
    all_cells = dem_for_extent(spark, base).cache()
    county = all_cells.first().county_id
    e = county_extents(spark, base).where(F.col("county_id") == county).first()
    got = clip_elevation(spark, f"{tmp_path}/t", meta, (e.min_x, e.max_x, e.min_y, e.max_y))
    _same(got.withColumn("elevation", F.col("elevation").cast("smallint")), all_cells.where(F.col("county_id") == county).drop("county_id"))


def test_a_raster_without_a_nodata_value_keeps_its_cells(spark, tmp_path):
    meta = spark.createDataFrame([("r", 2, 1, 4326, None, 0.0, 0.0, 1.0, -1.0), ("s", 2, 1, 4326, 5.0, 0.0, 0.0, 1.0, -1.0)], META)
    cells = spark.createDataFrame([(r, 0, c, 5 + c) for r in "rs" for c in (0, 1)], "raster_id string, row_idx int, col_idx int, elevation int")
    got = {(r.raster_id, r.col_idx): r.value for r in mask_nodata(cells, meta).collect()}
    assert got == {("r", 0): 5.0, ("r", 1): 6.0, ("s", 0): None, ("s", 1): 6.0}
    meta.write.parquet(f"{tmp_path}/dem_meta.parquet")
    cells.write.parquet(f"{tmp_path}/dem_cells.parquet")
    stats = {r.raster_id: (r.nodata, r.min_elev, r.mean_elev) for r in dem_tile_stats(spark, str(tmp_path)).collect()}
    assert stats == {"r": (0, 5.0, 5.5), "s": (1, 6.0, 6.0)}
