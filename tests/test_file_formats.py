"""GeoTIFF and GeoPackage codecs: hand-built bytes from the specifications, and round trips."""

import os
import sqlite3
import struct
import tempfile

import numpy as np
import pandas as pd
import pytest
from terrascreen.sources.geotiff import (
    GeoTiffError, decode_geotiff, encode_geotiff, read_rasters, unpack_lzw, write_rasters,
)


def _hand_tiff(pixels=struct.pack(">6h", 1, 2, 3, -4, 5, -32768), bits=16, kind=2, compression=1, predictor=1):
    """A 3 x 2 big-endian TIFF with one strip, laid out by hand from TIFF 6.0."""
    entries = [
        (256, 3, 1, struct.pack(">HH", 3, 0)), (257, 3, 1, struct.pack(">HH", 2, 0)),
        (258, 3, 1, struct.pack(">HH", bits, 0)), (259, 3, 1, struct.pack(">HH", compression, 0)),
        (273, 4, 1, None), (277, 3, 1, struct.pack(">HH", 1, 0)), (278, 4, 1, struct.pack(">I", 2)),
        (279, 4, 1, struct.pack(">I", len(pixels))), (317, 3, 1, struct.pack(">HH", predictor, 0)),
        (339, 3, 1, struct.pack(">HH", kind, 0)),
        (33550, 12, 3, None), (33922, 12, 6, None), (42113, 2, 7, None),
    ]
    ifd_size = 2 + 12 * len(entries) + 4
    scale = struct.pack(">3d", 0.5, 0.25, 0.0)
    tie = struct.pack(">6d", 0, 0, 0, 10.0, 20.0, 0)
    nodata = b"-32768\0"
    extra_at = 8 + ifd_size
    scale_at, tie_at, nodata_at = extra_at, extra_at + len(scale), extra_at + len(scale) + len(tie)
    pix_at = nodata_at + len(nodata) + 1
    out = b"MM\0*" + struct.pack(">I", 8) + struct.pack(">H", len(entries))
    for tag, typ, count, val in entries:
        if tag == 273:
            val = struct.pack(">I", pix_at)
        elif tag == 33550:
            val = struct.pack(">I", scale_at)
        elif tag == 33922:
            val = struct.pack(">I", tie_at)
        elif tag == 42113:
            val = struct.pack(">I", nodata_at)
        out += struct.pack(">HHI", tag, typ, count) + val
    out += struct.pack(">I", 0) + scale + tie + nodata + b"\0" + pixels
    return out


def test_decode_hand_built_tiff():
    meta, arr = decode_geotiff(_hand_tiff())
    assert arr.tolist() == [[1, 2, 3], [-4, 5, -32768]]
    assert meta["nodata"] == -32768.0 and meta["srid"] is None
    assert (meta["origin_x"], meta["origin_y"], meta["step_x"], meta["step_y"]) == (10.0, 20.0, 0.5, -0.25)


def _codes(*codes_and_widths):
    """LZW codes as bytes, the high bit first."""
    text = "".join(f"{code:0{width}b}" for code, width in codes_and_widths)
    return int(text.ljust(-(-len(text) // 8) * 8, "0"), 2).to_bytes(-(-len(text) // 8), "big")


def _packed_lzw(data):
    """A plain LZW encoder to check the decoder with."""
    known, width, here, out = {bytes([b]): b for b in range(256)}, 9, b"", [(256, 9)]
    for b in data:
        if here + bytes([b]) in known:
            here += bytes([b])
            continue
        out.append((known[here], width))
        known[here + bytes([b])] = len(known) + 2
        here = bytes([b])
        if len(known) + 2 == 4094:
            out.append((256, 12))
            known, width = {bytes([b]): b for b in range(256)}, 9
        elif len(known) + 2 == 1 << width:
            width += 1
    return _codes(*out, (known[here], width), (257, width))


def test_lzw():
    worked = _codes(*[(c, 9) for c in (256, 7, 258, 8, 8, 258, 6, 6, 257)])
    assert unpack_lzw(worked) == bytes([7, 7, 7, 8, 8, 7, 7, 6, 6])
    data = np.random.default_rng(1).integers(0, 12, 40_000).astype(np.uint8).tobytes()
    assert unpack_lzw(_packed_lzw(data)) == data


def test_decode_predictors():
    # Differences along each row; the second row's last step wraps around.
    steps = struct.pack(">6h", 1, 1, 1, -4, 9, 32763)
    want = [[1, 2, 3], [-4, 5, -32768]]
    assert decode_geotiff(_hand_tiff(steps, predictor=2))[1].tolist() == want
    assert decode_geotiff(_hand_tiff(_packed_lzw(steps), compression=5, predictor=2))[1].tolist() == want
    rows = []
    for row in ([1.5, -2.0, 0.25], [1e10, 3.0, -7.5]):
        planes = np.frombuffer(struct.pack(">3f", *row), np.uint8).reshape(3, 4).T.ravel().astype(int)
        rows.append(np.diff(planes, prepend=0).astype(np.uint8).tobytes())
    got = decode_geotiff(_hand_tiff(b"".join(rows), bits=32, kind=3, predictor=3))[1]
    assert got.tolist() == [[1.5, -2.0, 0.25], [1e10, 3.0, -7.5]]


@pytest.mark.parametrize("dtype,deflate", [("float32", True), ("int16", False), ("float64", True)])
def test_geotiff_encode_decode(dtype, deflate):
    rng = np.random.default_rng(3)
    vals = rng.integers(-500, 3000, size=(70, 9)).astype(np.float64)
    if dtype.startswith("float"):
        vals[3, 4] = np.nan
    blob = encode_geotiff(vals, -81.5, 35.25, 1 / 3600, -1 / 3600, 4326, -32768.0, dtype, rows_per_strip=16, deflate=deflate)
    meta, got = decode_geotiff(blob)
    assert np.array_equal(np.isnan(got), np.isnan(vals))
    assert np.allclose(np.nan_to_num(got), np.nan_to_num(vals.astype(dtype)))
    assert meta["srid"] == 4326 and meta["nodata"] == -32768.0 and meta["width"] == 9 and meta["height"] == 70
    assert meta["step_y"] == -1 / 3600 and meta["origin_x"] == -81.5


def test_geotiff_rejects_other_files():
    with pytest.raises(GeoTiffError):
        decode_geotiff(b"PK\x03\x04 not a tiff")


def test_raster_round_trip_through_spark(spark, sf001):
    from terrascreen.plans.terrain import placed_cells
    from terrascreen.sources.tables import read_table

    meta = read_table(spark, sf001, "dem_meta")
    cells = placed_cells(read_table(spark, sf001, "dem_cells"), meta)
    folder = tempfile.mkdtemp(prefix="terrascreen-tif-")
    manifest = write_rasters(cells, meta, folder, value_col="elevation", dtype="int16").collect()
    assert len(manifest) == meta.count()
    got_cells, got_meta = read_rasters(spark, folder)
    want = cells.selectExpr("raster_id", "row_idx", "col_idx", "cast(elevation as double) as value")
    assert got_cells.exceptAll(want).count() == 0 and want.exceptAll(got_cells).count() == 0
    m = {r.raster_id: r for r in meta.collect()}
    for r in got_meta.collect():
        src = m[r.raster_id]
        assert (r.width, r.height, r.srid, r.nodata) == (src.width, src.height, src.srid, src.nodata)
        assert abs(r.origin_x - src.origin_x) < 1e-12 and abs(r.step_y - src.step_y) < 1e-15
