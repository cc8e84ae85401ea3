"""Assemblages of adjoining same-owner parcels, and DEM coverage with overlapping rasters."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from terrascreen.plans.parcels import parcel_assemblages
from terrascreen.plans.terrain import coverage_of_extents

# Degrees per metre near 35 N on the central meridian of UTM zone 17 (81 W), close enough to lay out squares.
DEG_PER_M_Y = 1.0 / 110950.0
DEG_PER_M_X = 1.0 / (111320.0 * math.cos(math.radians(35.0)))


def _square(x0_m, y0_m, size_m, hole=None):
    def pt(x, y):
        return f"{-81.0 + x * DEG_PER_M_X:.12f} {35.0 + y * DEG_PER_M_Y:.12f}"

    def ring(x, y, s):
        return f"({pt(x, y)}, {pt(x + s, y)}, {pt(x + s, y + s)}, {pt(x, y + s)}, {pt(x, y)})"

    rings = [ring(x0_m, y0_m, size_m)]
    if hole:
        rings.append(ring(*hole))
    return f"POLYGON ({', '.join(rings)})"


def _parcels(spark, rows):
    ts = dt.datetime(2024, 3, 1)
    return spark.createDataFrame(
        [(k, f"P{k}", "37001", "Alpha", "AA", owner, acres, wkt, "f.gpkg", ts) for k, owner, acres, wkt in rows],
        "parcel_key long, parcel_id string, county_id string, county_name string, state_abbr string, owner string, "
        "calc_acreage double, geom_as_wkt string, source_file string, loaded_at timestamp")


def test_assemblages_by_touch_gap_and_containment(spark):
    rows = [
        (1, "Ann Lee", 10.0, _square(0, 0, 100)),
        (2, " ann  lee ", 5.0, _square(100, 0, 100)),      # shares an edge with 1
        (3, "ANN LEE", 1.0, _square(200.3, 0, 100)),        # 0.3 m from 2
        (4, "Ann Lee", 2.0, _square(301.3, 0, 100)),        # 1 m from 3: apart
        (5, "Ann Lee", float("nan"), _square(1000, 1000, 300)),
        (6, "Ann Lee", 4.0, _square(1100, 1100, 50)),       # inside 5, 50 m from its edges
        (7, "Bo Ray", 3.0, _square(0, 100, 100)),           # touches 1, other owner
        (8, "   ", 9.0, _square(0, -100, 100)),             # blank owner: left out
        (9, "Ann Lee", 6.0, _square(2000, 2000, 300, hole=(2050, 2050, 200))),
        (10, "Ann Lee", 7.0, _square(2100, 2100, 50)),      # inside 9's hole, 50 m from it: apart
    ]
    got = {r.parcel_key: (r.assemblage_id, r.members, r.total_acres)
           for r in parcel_assemblages(spark, _parcels(spark, rows)).collect()}
    assert set(got) == {1, 2, 3, 4, 5, 6, 7, 9, 10}
    assert got[1] == got[2] == got[3] == (1, 3, 16.0)
    assert got[4] == (4, 1, 2.0)
    assert got[5] == got[6] == (5, 2, 4.0)
    assert got[7] == (7, 1, 3.0)
    assert got[9] == (9, 1, 6.0)
    assert got[10] == (10, 1, 7.0)


def _brute_union(boxes, extent, nx, ny):
    # Sample points sit mid-way between edges that line up with every box edge, so the count is exact.
    x0, y0, x1, y1 = extent
    xs = x0 + (np.arange(nx) + 0.5) * (x1 - x0) / nx
    ys = y0 + (np.arange(ny) + 0.5) * (y1 - y0) / ny
    gx, gy = np.meshgrid(xs, ys)
    hit = np.zeros_like(gx, dtype=bool)
    for a, b, c, d in boxes:
        hit |= (gx >= a) & (gx <= b) & (gy >= c) & (gy <= d)
    return hit.mean() * (x1 - x0) * (y1 - y0)


def test_coverage_counts_overlaps_once(spark):
    # Two 4x4 rasters with unit cells; the second is shifted by half a cell and three
    # cells, so they overlap on an offset grid. One cell of each is nodata.
    meta = spark.createDataFrame(
        [("a", 4, 4, 4326, -1.0, 0.0, 4.0, 1.0, -1.0), ("b", 4, 4, 4326, -1.0, 2.5, 5.5, 1.0, -1.0)],
        "raster_id string, width int, height int, srid int, nodata double, origin_x double, origin_y double, "
        "step_x double, step_y double")
    cells = []
    for rid in ("a", "b"):
        for r in range(4):
            for c in range(4):
                cells.append((rid, r, c, -1 if (r, c) == (1, 1) else 100))
    cells_df = spark.createDataFrame(cells, "raster_id string, row_idx int, col_idx int, elevation int").withColumn(
        "elevation", F.col("elevation").cast("smallint"))
    extent = (0.5, 0.5, 6.0, 5.0)
    extents = spark.createDataFrame([("x",) + extent], "county_id string, min_x double, min_y double, max_x double, max_y double")
    extents = extents.select("county_id", "min_x", "min_y", "max_x", "max_y")
    got = coverage_of_extents(extents, cells_df, meta).collect()[0]
    boxes = []
    for rid, ox, oy in (("a", 0.0, 4.0), ("b", 2.5, 5.5)):
        for r in range(4):
            for c in range(4):
                if (r, c) != (1, 1):
                    boxes.append((ox + c, ox + c + 1, oy - r - 1, oy - r))
    want = _brute_union(boxes, extent, nx=110, ny=90)
    assert abs(got.extent_area - 5.5 * 4.5) < 1e-12
    assert abs(got.covered_area - want) < 1e-9
    assert abs(got.coverage - got.covered_area / got.extent_area) < 1e-12


def test_coverage_measures_a_cell_once_for_all_extents(spark, monkeypatch):
    from terrascreen.plans import terrain

    kept, keep = {}, terrain.stored

    def counted(df, label):
        out = keep(df, label)
        kept[label] = out.count()
        return out

    monkeypatch.setattr(terrain, "stored", counted)
    meta = spark.createDataFrame(
        [(r, 4326, 10, 10, o, o, 1.0, -1.0, -1) for r, o in (("a", 0.0), ("b", 0.5))],
        "raster_id string, srid int, width int, height int, origin_x double, origin_y double, step_x double, step_y double, nodata int")
    cells = spark.createDataFrame([(r, i, j, 5) for r in "ab" for i in range(10) for j in range(10)],
                                  "raster_id string, row_idx int, col_idx int, elevation int")
    boxes = [(f"c{i:02}", -1.0, 11.0, -11.0, 1.0) for i in range(20)] + [("cut", 2.25, 3.25, -3.0, -2.0)]
    extents = spark.createDataFrame(boxes, "county_id string, min_x double, max_x double, min_y double, max_y double")
    got = {r.county_id: r.covered_area for r in terrain.coverage_of_extents(extents, cells, meta).collect()}
    # Two squares of 100 that share one of 9.5 by 9.5.
    assert got.pop("cut") == pytest.approx(1.0)
    assert len(got) == 20 and all(a == pytest.approx(200 - 9.5 * 9.5) for a in got.values())
    assert kept["own-areas"] == 200 and kept["cut-cells"] < 10
