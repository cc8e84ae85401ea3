"""Tiled region labelling equals a flood fill, whatever the tile size."""

import numpy as np
import pytest

from terrascreen.operators.raster import label_regions


def _flood(vals):
    h, w = vals.shape
    out = np.full((h, w), -1, dtype=np.int64)
    for r0 in range(h):
        for c0 in range(w):
            if out[r0, c0] >= 0 or np.isnan(vals[r0, c0]):
                continue
            stack, members = [(r0, c0)], []
            out[r0, c0] = 0
            while stack:
                r, c = stack.pop()
                members.append((r, c))
                for rr, cc in ((r + 1, c), (r - 1, c), (r, c + 1), (r, c - 1)):
                    if 0 <= rr < h and 0 <= cc < w and out[rr, cc] < 0 and vals[rr, cc] == vals[r, c]:
                        out[rr, cc] = 0
                        stack.append((rr, cc))
            label = min(r * w + c for r, c in members)
            for r, c in members:
                out[r, c] = label
    return out


@pytest.mark.parametrize("tile", [3, 5, 256])
def test_tiles_match_flood_fill(spark, tile):
    rng = np.random.default_rng(11)
    h, w = 23, 31
    vals = rng.integers(0, 3, size=(h, w)).astype(np.float64)
    vals[5, :] = 9.0          # a plateau row crossing every tile seam
    vals[:, 17] = 9.0         # and a column joining it into a U-shaped region
    vals[10:14, 20:24] = np.nan
    rows = [("r1", r, c, float(vals[r, c])) for r in range(h) for c in range(w) if not np.isnan(vals[r, c])]
    slope = spark.createDataFrame(rows, "raster_id string, row_idx int, col_idx int, slope double").selectExpr(
        "raster_id", "row_idx", "col_idx", "cast(slope as float) as slope")
    meta = spark.createDataFrame([("r1", w, h)], "raster_id string, width int, height int")
    got = {(r.row_idx, r.col_idx): r.region_id for r in label_regions(spark, slope, meta, tile=tile).collect()}
    want = _flood(vals)
    assert got == {(r, c): int(want[r, c]) for r in range(h) for c in range(w) if not np.isnan(vals[r, c])}


def test_region_rings_area_and_holes(spark):
    from pyspark.sql import functions as F

    from terrascreen.functions.wkt import bounds
    from terrascreen.operators.geometry import polygon_area
    from terrascreen.operators.raster import region_polygons, region_rings

    # A ring of 9s around a 1, a diagonal pair of 5s touching at a corner, and a 5 touching the pair.
    vals = np.array([
        [9, 9, 9, 0, 5],
        [9, 1, 9, 5, 0],
        [9, 9, 9, 0, 0],
        [0, 0, 0, 0, 0],
    ], dtype=np.float64)
    h, w = vals.shape
    rows = [("r1", r, c, float(vals[r, c])) for r in range(h) for c in range(w)]
    slope = spark.createDataFrame(rows, "raster_id string, row_idx int, col_idx int, slope double").selectExpr(
        "raster_id", "row_idx", "col_idx", "cast(slope as float) as slope")
    meta = spark.createDataFrame([("r1", w, h, 10.0, 20.0, 0.5, -0.5)],
                                 "raster_id string, width int, height int, origin_x double, origin_y double, step_x double, step_y double")
    regions = label_regions(spark, slope, meta, tile=2)
    figs = {r.region_id: r for r in region_polygons(regions, meta).collect()}
    rings = region_rings(regions, meta).withColumn("area", polygon_area(F.col("geom.parts"))).withColumn(
        "n_rings", F.aggregate(F.col("geom.parts"), F.lit(0), lambda acc, p: acc + F.size(p))).withColumn(
        "b", bounds(F.col("geom"))).collect()
    assert len(rings) == len(figs)
    for r in rings:
        f = figs[r.region_id]
        assert abs(abs(r.area) - f.area) < 1e-9
        assert r.n_rings - len(r.geom.parts) == f.n_holes
        assert (r.b.min_x, r.b.min_y, r.b.max_x, r.b.max_y) == (f.min_x, f.min_y, f.max_x, f.max_y)


def test_resampling_keeps_a_plane_and_scales_weights_around_nodata(spark):
    from terrascreen.operators.raster import resample

    meta = spark.createDataFrame([("a", 8, 6, 26917, None, 0.0, 0.0, 1.0, -1.0)],
                                 "raster_id string, width int, height int, srid int, nodata double, origin_x double, "
                                 "origin_y double, step_x double, step_y double")
    plane = [("a", r, c, None if (r, c) == (0, 0) else 10.0 * r + 3.0 * c) for r in range(6) for c in range(8)]
    cells = spark.createDataFrame(plane, "raster_id string, row_idx int, col_idx int, value double")

    def values(method, factor):
        return {(r["row_idx"], r["col_idx"]): r["value"] for r in resample(cells, meta, factor, method).collect()}

    for factor in (2, 3):
        middle = (factor - 1) / 2
        want = {(r, c): 10 * (factor * r + middle) + 3 * (factor * c + middle) for r in range(6 // factor) for c in range(8 // factor)}
        got = values("bilinear", factor)
        assert len(got) == (6 // factor) * -(-8 // factor)
        assert all(abs(got[k] - v) < 1e-9 for k, v in want.items() if k != (0, 0))
    assert abs(values("bilinear", 2)[0, 0] - (3 + 10 + 13) / 3) < 1e-9
    assert values("nearest", 3)[1, 1] == 10 * 4 + 3 * 4
    assert values("nearest", 2)[1, 1] == 10 * 3 + 3 * 3


def test_counties_share_the_clip_of_a_whole_raster(spark, tmp_path, monkeypatch):
    from terrascreen.plans import terrain

    box = "POLYGON (({0} 35, {1} 35, {1} 36, {0} 36, {0} 35))"
    parcels = [(1, "00001", 1.0, box.format(-82, -81)), (2, "00002", 1.0, box.format(-82.5, -81)), (3, "00003", 1.0, box.format(-81.4985, -81))]
    spark.createDataFrame(parcels, "parcel_key long, county_id string, calc_acreage double, geom_as_wkt string").write.parquet(f"{tmp_path}/parcels.parquet")
    cells = [("r", r, c, r * c) for r in range(4) for c in range(4)]
    spark.createDataFrame(cells, "raster_id string, row_idx int, col_idx int, elevation int").write.parquet(f"{tmp_path}/dem_cells.parquet")
    spark.createDataFrame([("r", 4, 4, 4326, -1.0, -81.5, 35.5, 0.001, -0.001)], "raster_id string, width int, height int, srid int, nodata double, "
                          "origin_x double, origin_y double, step_x double, step_y double").write.parquet(f"{tmp_path}/dem_meta.parquet")
    clips, clip = [], terrain.clip_rasters
    monkeypatch.setattr(terrain, "clip_rasters", lambda c, m, windows, key: clips.append(windows.count()) or clip(c, m, windows, key))
    got = {}
    for row in terrain.terrain_slope(spark, str(tmp_path)).collect():
        assert row.raster_id == f"{row.county_id}|r" and row.source_raster == "r"
        got.setdefault(row.county_id, []).append((row.region_id, row.slope_value, row.n_cells, row.min_x, row.max_y))
    assert clips == [2]
    assert sorted(got["00001"]) == sorted(got["00002"]) and sum(n for _, _, n, *_ in got["00001"]) == 16
    assert sum(n for _, _, n, *_ in got["00003"]) == 12
