"""Single-band GeoTIFF rasters to and from cell tables.

Supported subset, from the TIFF 6.0 and OGC GeoTIFF 1.1 specifications:
little- or big-endian classic TIFF, one band, north-up (pixel scale and one
tie point), strips or tiles, uncompressed, Deflate or LZW, with or without a
predictor, integer or float samples, EPSG code from the GeoKey directory and
nodata from the GDAL nodata tag. Anything else fails with a clear error naming
the file.

Reading is a ``binaryFile`` scan with one ``mapInPandas`` decode per file, so
it scales with the number of files; Spark's binary source holds a file in
one row, so a single file must stay under 2 GB. Writing packs strips of rows
in parallel and then joins each raster's strips to its file.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrascreen.sources.files import write_file

# TIFF tag numbers used here (TIFF 6.0; GeoTIFF 1.1; GDAL nodata).
IMAGE_WIDTH, IMAGE_LENGTH, BITS_PER_SAMPLE, COMPRESSION = 256, 257, 258, 259
PHOTOMETRIC, STRIP_OFFSETS, SAMPLES_PER_PIXEL, ROWS_PER_STRIP, STRIP_BYTE_COUNTS = 262, 273, 277, 278, 279
PLANAR_CONFIG, PREDICTOR, TILE_WIDTH, TILE_LENGTH, TILE_OFFSETS, TILE_BYTE_COUNTS = 284, 317, 322, 323, 324, 325
SAMPLE_FORMAT = 339
MODEL_PIXEL_SCALE, MODEL_TIEPOINT, GEO_KEY_DIRECTORY, GDAL_NODATA = 33550, 33922, 34735, 42113
# GeoKeys: model type, raster type, geographic CRS, projected CRS.
GT_MODEL_TYPE, GT_RASTER_TYPE, GEOGRAPHIC_TYPE, PROJECTED_CS_TYPE = 1024, 1025, 2048, 3072

# TIFF field types: (struct code, size).
_TYPES = {1: ("B", 1), 2: ("c", 1), 3: ("H", 2), 4: ("I", 4), 5: ("II", 8), 6: ("b", 1), 7: ("B", 1),
          8: ("h", 2), 9: ("i", 4), 10: ("ii", 8), 11: ("f", 4), 12: ("d", 8), 16: ("Q", 8)}

RASTER_ROW_SCHEMA = (
    "raster_id string, width int, height int, srid int, nodata double, origin_x double, origin_y double, "
    "step_x double, step_y double, row_idx int, values array<double>"
)
#: Rows of a raster that are packed together.
STRIP_ROWS = 64
MANIFEST_SCHEMA = "raster_id string, path string, width int, height int, cells long, bytes long"


class GeoTiffError(ValueError):
    pass


# ---- decoding ----------------------------------------------------------------------

def _tags(data: bytes, where: str) -> tuple[str, dict[int, tuple]]:
    order = {b"II": "<", b"MM": ">"}.get(data[:2])
    if order is None or struct.unpack(order + "H", data[2:4])[0] != 42:
        raise GeoTiffError(f"{where}: not a classic TIFF file")
    (ifd,) = struct.unpack(order + "I", data[4:8])
    (n,) = struct.unpack(order + "H", data[ifd:ifd + 2])
    tags = {}
    for i in range(n):
        tag, typ, count, raw = struct.unpack(order + "HHI4s", data[ifd + 2 + 12 * i: ifd + 14 + 12 * i])
        if typ not in _TYPES:
            continue
        code, size = _TYPES[typ]
        total = size * count
        blob = raw[:total] if total <= 4 else data[struct.unpack(order + "I", raw)[0]:][:total]
        if typ == 2:
            tags[tag] = (blob.rstrip(b"\0").decode("ascii", "replace"),)
        else:
            tags[tag] = struct.unpack(order + code * count, blob)
    return order, tags


def _epsg(keys: tuple | None) -> int | None:
    if not keys or len(keys) < 4:
        return None
    found = {}
    for i in range(keys[3]):
        k, loc, _, val = keys[4 + 4 * i: 8 + 4 * i]
        if loc == 0:
            found[k] = val
    return found.get(PROJECTED_CS_TYPE) or found.get(GEOGRAPHIC_TYPE)


def unpack_lzw(data: bytes) -> bytes:
    """LZW as TIFF 6.0 has it: codes from the high bit on, which grow one entry early."""
    clear, end = 256, 257
    start = [bytes([b]) for b in range(256)] + [b"", b""]
    table, width, held, bits, before, out = start.copy(), 9, 0, 0, b"", []
    for byte in data:
        held, bits = (held << 8) | byte, bits + 8
        if bits < width:
            continue
        bits -= width
        code, held = held >> bits, held & ((1 << bits) - 1)
        if code == end:
            break
        if code == clear:
            table, width, before = start.copy(), 9, b""
            continue
        here = table[code] if code < len(table) else before + before[:1]
        if before:
            table.append(before + here[:1])
            if len(table) == (1 << width) - 1 and width < 12:
                width += 1
        out.append(here)
        before = here
    return b"".join(out)


_UNPACK = {1: bytes, 5: unpack_lzw, 8: zlib.decompress, 32946: zlib.decompress}


def _samples(raw: bytes, dtype: np.dtype, rows: int, cols: int, predictor: int) -> np.ndarray:
    """The samples of an unpacked strip or tile. A predictor stores each row as differences."""
    if predictor == 3:  # of bytes, with the samples' highest bytes first, then their second ones, and so on
        size = dtype.itemsize
        planes = np.frombuffer(raw, np.uint8, rows * cols * size).reshape(rows, cols * size).cumsum(axis=1, dtype=np.uint8)
        joined = np.ascontiguousarray(planes.reshape(rows, size, cols).transpose(0, 2, 1))
        return joined.view(dtype.newbyteorder(">")).reshape(rows, cols)
    if predictor == 2:  # of whole samples, which wrap around
        whole = np.frombuffer(raw, f"{dtype.str[0]}u{dtype.itemsize}", rows * cols).reshape(rows, cols)
        native = np.dtype(f"u{dtype.itemsize}")
        return whole.cumsum(axis=1, dtype=native).view(dtype.newbyteorder("="))
    return np.frombuffer(raw, dtype, rows * cols).reshape(rows, cols)


def decode_geotiff(data: bytes, where: str = "file") -> tuple[dict, np.ndarray]:
    """Band 1 of a GeoTIFF as (grid metadata, 2-D float64 array)."""
    order, t = _tags(data, where)
    width, height = t[IMAGE_WIDTH][0], t[IMAGE_LENGTH][0]
    if t.get(SAMPLES_PER_PIXEL, (1,))[0] != 1:
        raise GeoTiffError(f"{where}: only single-band rasters are supported")
    comp = t.get(COMPRESSION, (1,))[0]
    if comp not in _UNPACK:
        raise GeoTiffError(f"{where}: compression {comp} is not supported (uncompressed, Deflate or LZW only)")
    predictor = t.get(PREDICTOR, (1,))[0]
    if predictor not in (1, 2, 3):
        raise GeoTiffError(f"{where}: predictor {predictor} is not supported")
    bits, fmt = t.get(BITS_PER_SAMPLE, (8,))[0], t.get(SAMPLE_FORMAT, (1,))[0]
    kind = {1: "u", 2: "i", 3: "f"}.get(fmt)
    if kind is None:
        raise GeoTiffError(f"{where}: sample format {fmt} is not supported")
    dtype = np.dtype(f"{kind}{bits // 8}").newbyteorder(order)
    out = np.empty((height, width), dtype=np.float64)

    def chunk(offset, count, rows, cols):
        return _samples(_UNPACK[comp](data[offset:offset + count]), dtype, rows, cols, predictor)

    if TILE_OFFSETS in t:
        tw, th = t[TILE_WIDTH][0], t[TILE_LENGTH][0]
        across = (width + tw - 1) // tw
        for i, (off, cnt) in enumerate(zip(t[TILE_OFFSETS], t[TILE_BYTE_COUNTS])):
            r0, c0 = (i // across) * th, (i % across) * tw
            tile = chunk(off, cnt, th, tw)
            h, w = min(th, height - r0), min(tw, width - c0)
            out[r0:r0 + h, c0:c0 + w] = tile[:h, :w]
    else:
        rps = t.get(ROWS_PER_STRIP, (height,))[0]
        for i, (off, cnt) in enumerate(zip(t[STRIP_OFFSETS], t[STRIP_BYTE_COUNTS])):
            r0 = i * rps
            h = min(rps, height - r0)
            out[r0:r0 + h] = chunk(off, cnt, h, width)
    if MODEL_PIXEL_SCALE not in t or MODEL_TIEPOINT not in t:
        raise GeoTiffError(f"{where}: no pixel scale and tie point, so the grid is not north-up")
    sx, sy = t[MODEL_PIXEL_SCALE][0], t[MODEL_PIXEL_SCALE][1]
    i, j, _, x, y, _ = t[MODEL_TIEPOINT][:6]
    nodata = t.get(GDAL_NODATA, (None,))[0]
    meta = {
        "width": width, "height": height, "srid": _epsg(t.get(GEO_KEY_DIRECTORY)),
        "nodata": float(nodata) if nodata not in (None, "") else None,
        "origin_x": x - i * sx, "origin_y": y + j * sy, "step_x": sx, "step_y": -sy,
    }
    return meta, out


# ---- encoding ----------------------------------------------------------------------

def pack_strip(values: np.ndarray, dtype: str, deflate: bool) -> bytes:
    """Some whole rows of a raster as a little-endian strip."""
    raw = values.astype(np.dtype(dtype).newbyteorder("<")).tobytes()
    return zlib.compress(raw, 6) if deflate else raw


def encode_geotiff(values: np.ndarray, origin_x: float, origin_y: float, step_x: float, step_y: float,
                   srid: int, nodata: float | None = None, dtype: str = "float32",
                   rows_per_strip: int = STRIP_ROWS, deflate: bool = True) -> bytes:
    """A little-endian single-band GeoTIFF in strips; ``step_y`` is negative (north-up)."""
    height, width = values.shape
    strips = [pack_strip(values[r:r + rows_per_strip], dtype, deflate) for r in range(0, height, rows_per_strip)]
    return join_strips(strips, width, height, origin_x, origin_y, step_x, step_y, srid, nodata, dtype, rows_per_strip, deflate)


def join_strips(strips: list[bytes], width: int, height: int, origin_x: float, origin_y: float, step_x: float, step_y: float,
                srid: int, nodata: float | None, dtype: str, rows_per_strip: int, deflate: bool) -> bytes:
    """The file around packed strips."""
    kind = np.dtype(dtype).kind
    geographic = srid == 4326 or 4000 <= srid < 5000
    keys = [1, 1, 0, 3, GT_MODEL_TYPE, 0, 1, 2 if geographic else 1, GT_RASTER_TYPE, 0, 1, 1,
            GEOGRAPHIC_TYPE if geographic else PROJECTED_CS_TYPE, 0, 1, srid]
    entries = [
        (IMAGE_WIDTH, 4, [width]), (IMAGE_LENGTH, 4, [height]), (BITS_PER_SAMPLE, 3, [np.dtype(dtype).itemsize * 8]),
        (COMPRESSION, 3, [8 if deflate else 1]), (PHOTOMETRIC, 3, [1]), (STRIP_OFFSETS, 4, [0] * len(strips)),
        (SAMPLES_PER_PIXEL, 3, [1]), (ROWS_PER_STRIP, 4, [rows_per_strip]),
        (STRIP_BYTE_COUNTS, 4, [len(s) for s in strips]), (PLANAR_CONFIG, 3, [1]),
        (SAMPLE_FORMAT, 3, [{"u": 1, "i": 2, "f": 3}[kind]]),
        (MODEL_PIXEL_SCALE, 12, [step_x, -step_y, 0.0]), (MODEL_TIEPOINT, 12, [0.0, 0.0, 0.0, origin_x, origin_y, 0.0]),
        (GEO_KEY_DIRECTORY, 3, keys),
    ]
    if nodata is not None:
        entries.append((GDAL_NODATA, 2, repr(float(nodata)).encode("ascii") + b"\0"))
    entries.sort(key=lambda e: e[0])
    ifd_at = 8
    extra_at = ifd_at + 2 + 12 * len(entries) + 4
    extra, packed = b"", []
    for tag, typ, vals in entries:
        code, size = _TYPES[typ]
        blob = vals if typ == 2 else struct.pack("<" + code * len(vals), *vals)
        packed.append([tag, typ, len(vals), blob])
    data_at = extra_at + sum(len(b[3]) + (len(b[3]) & 1) for b in packed if len(b[3]) > 4)
    offsets, pos = [], data_at
    for s in strips:
        offsets.append(pos)
        pos += len(s)
    for p in packed:
        if p[0] == STRIP_OFFSETS:
            p[3] = struct.pack("<" + "I" * len(offsets), *offsets)
    head = bytearray(b"II*\0" + struct.pack("<I", ifd_at) + struct.pack("<H", len(entries)))
    for tag, typ, count, blob in packed:
        if len(blob) <= 4:
            head += struct.pack("<HHI", tag, typ, count) + blob.ljust(4, b"\0")
        else:
            head += struct.pack("<HHII", tag, typ, count, extra_at + len(extra))
            extra += blob + (b"\0" if len(blob) & 1 else b"")
    head += struct.pack("<I", 0)
    return bytes(head) + extra + b"".join(strips)


# ---- Spark jobs --------------------------------------------------------------------

def read_rasters(spark: SparkSession, path: str, glob: str = "*.tif") -> tuple[DataFrame, DataFrame]:
    """Band 1 of every GeoTIFF under ``path`` as (cells, meta) tables.

    ``raster_id`` is the file name without its extension. Cells are
    ``raster_id, row_idx, col_idx, value`` (double); meta has the grid of
    each raster as in ``dem_meta``.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true").load(path)

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for p, content in zip(pdf["path"], pdf["content"]):
                meta, arr = decode_geotiff(bytes(content), p)
                rid = os.path.splitext(os.path.basename(p))[0]
                yield pd.DataFrame({
                    "raster_id": rid, **{k: [meta[k]] * arr.shape[0] for k in meta},
                    "row_idx": np.arange(arr.shape[0], dtype=np.int32), "values": list(arr),
                })

    rows = files.select("path", "content").mapInPandas(decode, RASTER_ROW_SCHEMA)
    meta = rows.where(F.col("row_idx") == 0).drop("row_idx", "values")
    cells = rows.select("raster_id", "row_idx", F.posexplode("values").alias("col_idx", "value")).select(
        "raster_id", "row_idx", F.col("col_idx").cast("int"), "value")
    return cells, meta


def write_rasters(cells: DataFrame, meta: DataFrame, path: str, value_col: str = "value",
                  dtype: str = "float32") -> DataFrame:
    """Write one single-band GeoTIFF per raster on its own grid; returns the manifest.

    Strips of rows are packed in parallel; the task that writes a file only
    joins its packed strips. Cells absent or null are written as the raster's
    nodata value (NaN for float output when the raster has none), cells outside
    the grid are left out. ``path`` is a folder that all executors can write.
    """
    m = meta.select("raster_id", "width", "height", "srid", "nodata", "origin_x", "origin_y", "step_x", "step_y")
    last = F.floor((F.col("height") - 1) / STRIP_ROWS).cast("int")
    strips = m.select("raster_id", "width", "height", "nodata", F.explode(F.sequence(F.lit(0), last)).alias("strip"))
    values = cells.select("raster_id", F.floor(F.col("row_idx") / STRIP_ROWS).cast("int").alias("strip"), "row_idx", "col_idx",
                          F.col(value_col).cast("double").alias("value"))

    def pack(pdf: pd.DataFrame) -> pd.DataFrame:
        first = pdf.iloc[0]
        width, strip = int(first["width"]), int(first["strip"])
        start = strip * STRIP_ROWS
        fill = first["nodata"] if not pd.isna(first["nodata"]) else np.nan if np.dtype(dtype).kind == "f" else 0.0
        grid = np.full((min(STRIP_ROWS, int(first["height"]) - start), width), fill, dtype=np.float64)
        placed = pdf[(pdf["row_idx"] >= 0) & (pdf["row_idx"] < first["height"]) & (pdf["col_idx"] >= 0) & (pdf["col_idx"] < width)]
        value = placed["value"].to_numpy(dtype=np.float64)
        grid[placed["row_idx"].to_numpy(np.int64) - start, placed["col_idx"].to_numpy(np.int64)] = np.where(np.isnan(value), fill, value)
        return pd.DataFrame([{"raster_id": first["raster_id"], "strip": strip, "cells": len(placed),
                              "data": pack_strip(grid, dtype, True)}])

    def write(pdf: pd.DataFrame) -> pd.DataFrame:
        first = pdf.iloc[0]
        blob = join_strips(pdf.sort_values("strip")["data"].tolist(), int(first["width"]), int(first["height"]),
                           *map(float, first[["origin_x", "origin_y", "step_x", "step_y"]]), int(first["srid"]),
                           None if pd.isna(first["nodata"]) else float(first["nodata"]), dtype, STRIP_ROWS, True)
        return pd.DataFrame([{"raster_id": first["raster_id"], "path": write_file(path, f"{first['raster_id']}.tif", blob),
                              "width": first["width"], "height": first["height"], "cells": pdf["cells"].sum(), "bytes": len(blob)}])

    packed = strips.join(values, ["raster_id", "strip"], "left").groupBy("raster_id", "strip").applyInPandas(
        pack, "raster_id string, strip int, cells long, data binary")
    return packed.join(m, "raster_id").groupBy("raster_id").applyInPandas(write, MANIFEST_SCHEMA)
