"""Raster operators on cell tables.

A raster is a cell table ``raster_id, row_idx, col_idx, value`` (null value =
nodata or missing) plus one metadata row ``raster_id, width, height, srid,
nodata, origin_x, origin_y, step_x, step_y`` (north-up, origin at the outer
corner of cell (0, 0), ``step_y < 0``). Operators never assume one raster per
task: slopes and regions are worked out in square tiles that carry the cells
around them, so partitions and tiles cannot change a value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrascreen.operators.graph import connected_components
from terrascreen.session import stored

META_COLUMNS = ["raster_id", "width", "height", "srid", "nodata", "origin_x", "origin_y", "step_x", "step_y"]
# Side of the square tiles that slopes and regions are worked out in, in cells.
TILE = 256


def mask_nodata(cells: DataFrame, meta: DataFrame, value_col: str = "elevation") -> DataFrame:
    """Cells of known rasters with ``value`` as double, null where it equals nodata. A raster may have no nodata value."""
    j = cells.join(meta.select("raster_id", "nodata"), "raster_id")
    return j.select("raster_id", "row_idx", "col_idx", F.nullif(F.col(value_col).cast("double"), F.col("nodata")).alias("value"))


def grid_cells(meta: DataFrame) -> DataFrame:
    """Every (raster_id, row_idx, col_idx) of each raster's grid.

    Rows are exploded first and spread over the cluster before columns are,
    so a very large raster is not generated by one task.
    """
    rows = meta.select("raster_id", "width", F.explode(F.sequence(F.lit(0), F.col("height") - 1)).alias("row_idx"))
    rows = rows.repartition("raster_id", "row_idx")
    return rows.select("raster_id", "row_idx", F.explode(F.sequence(F.lit(0), F.col("width") - 1)).alias("col_idx"))


def _by_tile(cells: DataFrame, meta: DataFrame, tile: int, also: Sequence[str] = ()):
    """Non-null cells grouped into square tiles, each with the cells one step around it.

    A cell on a tile's rim also goes to the tiles beside it, a few percent of
    all cells. Every tile of a raster's grid gets one further row with a null
    value, so tiles without cells are there too. All rows carry the grid's
    size and the columns of ``also`` from ``meta``.
    """
    size = meta.select("raster_id", "width", "height", *also)

    def tiles_near(idx, n):
        return F.sequence(F.floor(F.greatest(idx - 1, F.lit(0)) / tile).cast("int"),
                          F.floor(F.least(idx + 1, n - 1) / tile).cast("int"))

    full = cells.where(F.col("value").isNotNull()).join(size, "raster_id")
    full = full.withColumn("tr", F.explode(tiles_near(F.col("row_idx"), F.col("height")))).withColumn(
        "tc", F.explode(tiles_near(F.col("col_idx"), F.col("width"))))
    every = size.withColumn("tr", F.explode(F.sequence(F.lit(0), F.floor((F.col("height") - 1) / tile).cast("int")))).withColumn(
        "tc", F.explode(F.sequence(F.lit(0), F.floor((F.col("width") - 1) / tile).cast("int"))))
    corner = every.select("raster_id", "tr", "tc", (F.col("tr") * tile).alias("row_idx"), (F.col("tc") * tile).alias("col_idx"),
                          F.lit(None).cast("double").alias("value"), "width", "height", *also)
    return full.select(*corner.columns).unionByName(corner).groupBy("raster_id", "tr", "tc")


def _tile_values(pdf, tile: int):
    """First row and column of a tile, and its values with one cell more on each side (NaN = null)."""
    import numpy as np

    r0, c0 = int(pdf["tr"].iat[0]) * tile, int(pdf["tc"].iat[0]) * tile
    h = min(tile, int(pdf["height"].iat[0]) - r0)
    w = min(tile, int(pdf["width"].iat[0]) - c0)
    z = np.full((h + 2, w + 2), np.nan)
    known = pdf[pdf["value"].notna()]
    z[known["row_idx"].to_numpy() - r0 + 1, known["col_idx"].to_numpy() - c0 + 1] = known["value"].to_numpy()
    return r0, c0, z


def _tile_gradients(pdf, tile: int):
    """First row and column of a tile, and its two gradients as arrays (NaN = null)."""
    import numpy as np

    r0, c0, z = _tile_values(pdf, tile)
    h, w = z.shape[0] - 2, z.shape[1] - 2
    # Past the raster's edge, the edge cells repeat.
    if r0 == 0:
        z[0] = z[1]
    if r0 + h == int(pdf["height"].iat[0]):
        z[-1] = z[-2]
    if c0 == 0:
        z[:, 0] = z[:, 1]
    if c0 + w == int(pdf["width"].iat[0]):
        z[:, -1] = z[:, -2]
    down, right = z[2:] - z[:-2], z[:, 2:] - z[:, :-2]
    g_row = down[:, :-2] + 2 * down[:, 1:-1] + down[:, 2:]
    g_col = right[:-2] + 2 * right[1:-1] + right[2:]
    # The middle cell has no weight in either, but must hold a value.
    gap = np.isnan(z[1:-1, 1:-1]) | np.isnan(g_row) | np.isnan(g_col)
    g_row[gap] = g_col[gap] = np.nan
    return r0, c0, g_row, g_col


def sobel_gradients(cells: DataFrame, meta: DataFrame, tile: int = TILE) -> DataFrame:
    """Sobel derivatives along rows (``g_row``) and columns (``g_col``) for every grid cell.

    ``cells`` carries ``value`` (null = nodata); a position may repeat with the
    same value. Neighbour indices are clamped at the raster edge. A gradient is
    null unless all nine cells of its (clamped) neighbourhood hold a value.
    """
    def rows(pdf):
        import numpy as np
        import pandas as pd

        r0, c0, g_row, g_col = _tile_gradients(pdf, tile)
        r, c = np.indices(g_row.shape)
        return pd.DataFrame({"raster_id": pdf["raster_id"].iat[0], "row_idx": r.ravel() + r0, "col_idx": c.ravel() + c0,
                             "g_row": g_row.ravel(), "g_col": g_col.ravel()})

    return _by_tile(cells, meta, tile).applyInPandas(
        rows, "raster_id string, row_idx int, col_idx int, g_row double, g_col double")


# Weights under this count as none when cells are interpolated.
LEAST_WEIGHT = 1e-6


def mosaic(cells: DataFrame, meta: DataFrame, step: float, tile: int = TILE) -> DataFrame:
    """All rasters merged into one grid of ``step`` map units whose lines pass through (0, 0).

    Each raster gives the bilinear value at the grid's cell centres, and none where a cell that it needs is null or
    outside. Output: ``row_idx`` (counting upwards), ``col_idx``, ``elevation`` (the mean over rasters), ``rasters``.
    """
    def rows(pdf):
        import numpy as np
        import pandas as pd

        r0, c0, z = _tile_values(pdf, tile)

        def along(first, n, origin, size):
            """Grid indices whose centre has its lower neighbour in the tile, that neighbour's place in z, and the offset from it."""
            ends = sorted((origin + (first + k) * size) / step for k in (0, n + 1))
            out = np.arange(int(np.floor(ends[0])) - 1, int(np.ceil(ends[1])) + 2)
            at = ((out + 0.5) * step - origin) / size - 0.5
            low = np.floor(at + LEAST_WEIGHT).astype(np.int64)
            mine = (low >= first) & (low < first + n)
            return out[mine], low[mine] - first + 1, np.maximum(at - low, 0.0)[mine]

        out_r, i, dy = along(r0, z.shape[0] - 2, pdf["origin_y"].iat[0], pdf["step_y"].iat[0])
        out_c, j, dx = along(c0, z.shape[1] - 2, pdf["origin_x"].iat[0], pdf["step_x"].iat[0])
        total, weights = np.zeros((len(i), len(j))), np.zeros((len(i), len(j)))
        for down, wy in ((0, 1 - dy), (1, dy)):
            for right, wx in ((0, 1 - dx), (1, dx)):
                weight = wy[:, None] * wx[None, :]
                counts = weight >= LEAST_WEIGHT
                total += np.where(counts, weight * z[np.ix_(i + down, j + right)], 0.0)
                weights += np.where(counts, weight, 0.0)
        r, c = np.nonzero(~np.isnan(total))
        return pd.DataFrame({"row_idx": out_r[r], "col_idx": out_c[c], "value": total[r, c] / weights[r, c]})

    placed = _by_tile(cells, meta, tile, ("origin_x", "origin_y", "step_x", "step_y"))
    return placed.applyInPandas(rows, "row_idx long, col_idx long, value double").groupBy("row_idx", "col_idx").agg(
        F.avg("value").alias("elevation"), F.count("*").cast("int").alias("rasters"))


def slope_magnitude(gradients: DataFrame) -> DataFrame:
    """Unscaled gradient magnitude sqrt(g_row^2 + g_col^2), computed in double, stored as float."""
    s = F.sqrt(F.col("g_row") * F.col("g_row") + F.col("g_col") * F.col("g_col")).cast("float")
    return gradients.select("raster_id", "row_idx", "col_idx", s.alias("slope"))


LABELLED = "raster_id string, row_idx int, col_idx int, slope float, tile_label long"


def _label(slope, r0: int, c0: int, width: int):
    """The smallest ``row * width + col`` of each cell's 4-connected area of equal slope within a tile.

    Cells take the smallest label beside them, then the label of the cell it
    names, so long winding areas settle in few passes.
    """
    import numpy as np

    h, w = slope.shape
    lab = np.arange(h * w).reshape(h, w)
    right, down = slope[:, :-1] == slope[:, 1:], slope[:-1] == slope[1:]
    while True:
        new = lab.copy()
        for same, a, b in ((right, new[:, :-1], new[:, 1:]), (down, new[:-1], new[1:])):
            low = np.minimum(a, b)
            np.copyto(a, low, where=same)
            np.copyto(b, np.minimum(b, low), where=same)
        new = new.ravel()[new]
        if np.array_equal(new, lab):
            return (lab // w + r0) * width + lab % w + c0
        lab = new


def _labelled_rows(raster_id, slope, r0: int, c0: int, width: int):
    import numpy as np
    import pandas as pd

    r, c = np.nonzero(~np.isnan(slope))
    return pd.DataFrame({"raster_id": raster_id, "row_idx": r + r0, "col_idx": c + c0, "slope": slope[r, c],
                         "tile_label": _label(slope, r0, c0, width)[r, c]})


def label_regions(spark: SparkSession, slope: DataFrame, meta: DataFrame, tile: int = TILE) -> DataFrame:
    """4-connected regions of exactly equal slope; ``region_id`` = smallest row*width+col.

    Output: ``raster_id, row_idx, col_idx, region_id, slope`` for non-null cells.
    """
    def rows(pdf):
        import numpy as np

        r0, c0 = int(pdf["tr"].iat[0]) * tile, int(pdf["tc"].iat[0]) * tile
        r, c = pdf["row_idx"].to_numpy() - r0, pdf["col_idx"].to_numpy() - c0
        grid = np.full((int(r.max()) + 1, int(c.max()) + 1), np.nan, dtype=np.float32)
        grid[r, c] = pdf["slope"].to_numpy()
        return _labelled_rows(pdf["raster_id"].iat[0], grid, r0, c0, int(pdf["width"].iat[0]))

    s = slope.where(F.col("slope").isNotNull()).join(meta.select("raster_id", "width"), "raster_id").withColumns({
        "tr": F.floor(F.col("row_idx") / tile), "tc": F.floor(F.col("col_idx") / tile)})
    return _join_tiles(spark, s.groupBy("raster_id", "tr", "tc").applyInPandas(rows, LABELLED), tile)


def slope_regions(spark: SparkSession, cells: DataFrame, meta: DataFrame, tile: int = TILE) -> DataFrame:
    """The regions of :func:`label_regions`, straight from elevation: slope and labels come from one pass over each tile."""
    def rows(pdf):
        import numpy as np

        r0, c0, g_row, g_col = _tile_gradients(pdf, tile)
        slope = np.sqrt(g_row * g_row + g_col * g_col).astype(np.float32)
        return _labelled_rows(pdf["raster_id"].iat[0], slope, r0, c0, int(pdf["width"].iat[0]))

    return _join_tiles(spark, _by_tile(cells, meta, tile).applyInPandas(rows, LABELLED), tile)


def _join_tiles(spark: SparkSession, labelled: DataFrame, t: int) -> DataFrame:
    """Merge the labels that meet across a tile seam with equal slope; only those go through connected components."""
    # Stored once: the seams and the final labelling both read the tile labels.
    tiles = stored(labelled, "tile-labels")
    row, col = F.col("row_idx"), F.col("col_idx")
    keys = ["raster_id", "row_idx", "col_idx", "slope"]

    def seam(low, other, moved):
        before = tiles.where(low % t == t - 1).select(*keys, F.col("tile_label").alias("u"))
        after = tiles.where((low % t == 0) & (low > 0)).select(
            "raster_id", (low - 1).alias(moved), other, "slope", F.col("tile_label").alias("v"))
        # Merged: labels take far less room in the files that Spark judges by than in a broadcast.
        return before.hint("merge").join(after, keys).select(F.col("raster_id").alias("g"), "u", "v")

    links = seam(row, "col_idx", "row_idx").unionByName(seam(col, "row_idx", "col_idx")).distinct()
    labels = connected_components(spark, links)
    out = tiles.join(labels.select(F.col("g").alias("raster_id"), F.col("node").alias("tile_label"), "label"),
                     ["raster_id", "tile_label"], "left")
    return out.select("raster_id", "row_idx", "col_idx", F.coalesce("label", "tile_label").alias("region_id"), "slope")


def region_polygons(regions: DataFrame, meta: DataFrame, tile: int = TILE) -> DataFrame:
    """Polygon figures per region: cells, area, holes and bounds in map units.

    The region is the union of its closed cell squares. It is connected, so
    its holes (bounded parts of the plane outside it, split at corner
    contacts) number 1 - (V - E + F), with V, E and F the distinct corners,
    unit edges and cells of the region (Euler characteristic of the cubical
    complex). Corners and edges inside a tile are counted there; those on a
    tile's rim, which another tile may share, are counted with a distinct.
    """
    def parts(pdf):
        import numpy as np
        import pandas as pd

        r0, c0 = int(pdf["tr"].iat[0]) * tile, int(pdf["tc"].iat[0]) * tile
        ids, reg = np.unique(pdf["region_id"].to_numpy(), return_inverse=True)
        r, c = pdf["row_idx"].to_numpy() - r0, pdf["col_idx"].to_numpy() - c0
        lab = np.full((tile, tile), -1)
        lab[r, c] = reg
        # V - E of what lies inside the tile: of the cells around a corner or edge, each region counts once.
        inner = np.zeros(len(ids), dtype=np.int64)
        for sign, around in (
            (-1, (lab[:-1], lab[1:])), (-1, (lab[:, :-1], lab[:, 1:])),
            (1, (lab[:-1, :-1], lab[:-1, 1:], lab[1:, :-1], lab[1:, 1:])),
        ):
            for i, cell in enumerate(around):
                first = cell >= 0
                for earlier in around[:i]:
                    first &= cell != earlier
                inner += sign * np.bincount(cell[first], minlength=len(ids))
        by = pdf.groupby("region_id", sort=True)
        out = by.agg(slope=("slope", "first"), n_cells=("slope", "size"), r0=("row_idx", "min"), r1=("row_idx", "max"),
                     c0=("col_idx", "min"), c1=("col_idx", "max")).reset_index()
        out["inner"] = inner
        out.insert(0, "raster_id", pdf["raster_id"].iat[0])
        return pd.DataFrame(out)

    r, c = F.col("row_idx"), F.col("col_idx")
    tiled = regions.select("raster_id", "region_id", "row_idx", "col_idx", "slope",
                           F.floor(r / tile).alias("tr"), F.floor(c / tile).alias("tc"))
    inside = tiled.groupBy("raster_id", "tr", "tc").applyInPandas(
        parts, "raster_id string, region_id long, slope float, n_cells long, r0 int, r1 int, c0 int, c1 int, inner long")
    # Corners (0) and edges along rows (1) and columns (2) of the rim cells, where they lie on the rim.
    sides = [(0, r + i, c + j) for i in (0, 1) for j in (0, 1)] + [(1, r + i, c) for i in (0, 1)] + [(2, r, c + j) for j in (0, 1)]
    rim = regions.where((r % tile).isin(0, tile - 1) | (c % tile).isin(0, tile - 1)).select(
        "raster_id", "region_id", F.explode(F.array(*[
            F.struct(F.lit(k).alias("kind"), y.alias("y"), x.alias("x")) for k, y, x in sides])).alias("s")
    ).select("raster_id", "region_id", "s.*")
    on_row, on_col = F.col("y") % tile == 0, F.col("x") % tile == 0
    rim = rim.where(((F.col("kind") == 0) & (on_row | on_col)) | ((F.col("kind") == 1) & on_row)
                    | ((F.col("kind") == 2) & on_col)).distinct()
    rim = rim.groupBy("raster_id", "region_id").agg(F.sum(F.when(F.col("kind") == 0, 1).otherwise(-1)).alias("inner"))
    both = inside.unionByName(rim, allowMissingColumns=True)
    agg = both.groupBy("raster_id", "region_id").agg(
        F.max("slope").cast("double").alias("slope_value"), F.sum("n_cells").alias("n_cells"),
        F.sum("inner").alias("v_less_e"), F.min("r0").alias("r0"), F.max("r1").alias("r1"),
        F.min("c0").alias("c0"), F.max("c1").alias("c1"))
    j = agg.join(meta.select("raster_id", "origin_x", "origin_y", "step_x", "step_y"), "raster_id")
    ox, oy, sx, sy = F.col("origin_x"), F.col("origin_y"), F.col("step_x"), F.col("step_y")
    xa, xb = ox + F.col("c0") * sx, ox + (F.col("c1") + 1) * sx
    ya, yb = oy + F.col("r0") * sy, oy + (F.col("r1") + 1) * sy
    return j.select(
        "raster_id", "region_id", "slope_value", "n_cells",
        (F.col("n_cells") * F.abs(sx * sy)).alias("area"),
        (F.lit(1) - F.col("v_less_e") - F.col("n_cells")).cast("int").alias("n_holes"),
        F.least(xa, xb).alias("min_x"), F.least(ya, yb).alias("min_y"),
        F.greatest(xa, xb).alias("max_x"), F.greatest(ya, yb).alias("max_y"),
    )


def region_boundary_edges(regions: DataFrame, meta: DataFrame) -> DataFrame:
    """Outline of every region as unit cell edges in map coordinates.

    Edges shared by two cells of the same region cancel; the rest are the
    region's rings (shell and holes), oriented with the region on the left.
    Output: ``raster_id, region_id, x0, y0, x1, y1``.
    """
    cells = regions.select("raster_id", "region_id", "row_idx", "col_idx")
    r, c = F.col("row_idx"), F.col("col_idx")
    # Each cell's four sides as directed corner pairs (counter-clockwise in index space).
    sides = F.array(
        F.struct(r.alias("r0"), c.alias("c0"), r.alias("r1"), (c + 1).alias("c1")),
        F.struct(r.alias("r0"), (c + 1).alias("c0"), (r + 1).alias("r1"), (c + 1).alias("c1")),
        F.struct((r + 1).alias("r0"), (c + 1).alias("c0"), (r + 1).alias("r1"), c.alias("c1")),
        F.struct((r + 1).alias("r0"), c.alias("c0"), r.alias("r1"), c.alias("c1")),
    )
    e = cells.select("raster_id", "region_id", F.explode(sides).alias("s")).select("raster_id", "region_id", "s.*")
    a = F.struct(F.col("r0").alias("r"), F.col("c0").alias("c"))
    b = F.struct(F.col("r1").alias("r"), F.col("c1").alias("c"))
    key = F.struct(F.least(a, b).alias("lo"), F.greatest(a, b).alias("hi"))
    counted = e.withColumn("k", key).groupBy("raster_id", "region_id", "k").agg(
        F.count("*").alias("n"), F.first(F.struct("r0", "c0", "r1", "c1")).alias("s"))
    outer = counted.where(F.col("n") == 1).select("raster_id", "region_id", "s.*")
    m = meta.select("raster_id", "origin_x", "origin_y", "step_x", "step_y")
    j = outer.join(m, "raster_id")
    return j.select(
        "raster_id", "region_id",
        (F.col("origin_x") + F.col("c0") * F.col("step_x")).alias("x0"),
        (F.col("origin_y") + F.col("r0") * F.col("step_y")).alias("y0"),
        (F.col("origin_x") + F.col("c1") * F.col("step_x")).alias("x1"),
        (F.col("origin_y") + F.col("r1") * F.col("step_y")).alias("y1"),
    )


def resample_mean(cells: DataFrame, meta: DataFrame, factor: int = 2) -> DataFrame:
    """Coarsen by an integer factor, averaging the non-null values of each block."""
    f = int(factor)
    if f < 1:
        raise ValueError("factor must be at least 1")
    blocks = cells.groupBy(
        "raster_id", F.floor(F.col("row_idx") / f).cast("int").alias("row_idx"),
        F.floor(F.col("col_idx") / f).cast("int").alias("col_idx"),
    ).agg(F.avg("value").alias("value"))
    out_meta = meta.select(
        "raster_id", F.ceil(F.col("width") / f).cast("int").alias("width"),
        F.ceil(F.col("height") / f).cast("int").alias("height"))
    grid = grid_cells(out_meta)
    out = grid.join(blocks, ["raster_id", "row_idx", "col_idx"], "left").join(out_meta, "raster_id")
    return out.select("raster_id", "row_idx", "col_idx", "value",
                      F.col("width").alias("out_width"), F.col("height").alias("out_height"))


def resample(cells: DataFrame, meta: DataFrame, factor: int = 2, method: str = "bilinear") -> DataFrame:
    """Coarsen by an integer factor: ``bilinear`` or ``nearest`` at the new cells' centres, or the blocks' ``average``.

    Bilinear values weigh the four cells around a centre. Of these, null ones and those past the raster's edge are left
    out and the others' weights scaled up. Nearest takes the lower right one where a centre lies between cells.
    """
    if method == "average":
        return resample_mean(cells, meta, factor).select("raster_id", "row_idx", "col_idx", "value")
    if method not in ("bilinear", "nearest"):
        raise ValueError(f"unknown resampling method {method}")
    f = int(factor)

    def sources(index):
        """Cells around a new centre along one axis, each with its weight."""
        at = (F.col(index) + 0.5) * f - 0.5
        if method == "nearest":
            return F.array(F.struct(F.floor(at + 0.5).cast("int").alias("i"), F.lit(1.0).alias("w")))
        low = F.floor(at)
        return F.filter(F.array(F.struct(low.cast("int").alias("i"), (1 - (at - low)).alias("w")),
                                F.struct((low + 1).cast("int").alias("i"), (at - low).alias("w"))), lambda s: s["w"] > 0)

    wanted = grid_cells(resampled_meta(meta, f)).withColumn("r", F.explode(sources("row_idx"))).withColumn(
        "c", F.explode(sources("col_idx")))
    around = wanted.select("raster_id", F.col("r.i").alias("src_row"), F.col("c.i").alias("src_col"), "row_idx", "col_idx",
                           (F.col("r.w") * F.col("c.w")).alias("weight"))
    source = cells.where(F.col("value").isNotNull()).select(
        "raster_id", F.col("row_idx").alias("src_row"), F.col("col_idx").alias("src_col"), "value")
    met = around.join(source, ["raster_id", "src_row", "src_col"], "left")
    weight = F.sum(F.when(F.col("value").isNotNull(), F.col("weight")))
    return met.groupBy("raster_id", "row_idx", "col_idx").agg((F.sum(F.col("value") * F.col("weight")) / weight).alias("value"))


def resampled_meta(meta: DataFrame, factor: int) -> DataFrame:
    f = int(factor)
    return meta.select(
        "raster_id", F.ceil(F.col("width") / f).cast("int").alias("width"),
        F.ceil(F.col("height") / f).cast("int").alias("height"), "srid", "nodata", "origin_x", "origin_y",
        (F.col("step_x") * f).alias("step_x"), (F.col("step_y") * f).alias("step_y"))


REGION_RINGS_SCHEMA = "raster_id string, region_id long, parts_json string"


def _trace_rings(pdf):
    """Chain each region's directed outline edges into closed rings, then group shell and holes.

    At a corner where the region touches itself, the turn rule takes the
    leftmost outgoing edge, so rings split there instead of crossing. Runs of
    collinear unit edges become one segment. Rings are classified by signed
    area: those turning like the largest ring are shells, the rest holes of
    the shell that holds their first vertex.
    """
    import json

    import pandas as pd

    def turn(d_in, d_out):
        # Cross product sign of two direction vectors: > 0 is a left turn.
        return d_in[0] * d_out[1] - d_in[1] * d_out[0]

    out = []
    for (rid, reg), grp in pdf.groupby(["raster_id", "region_id"], sort=False):
        outgoing = {}
        for x0, y0, x1, y1 in grp[["x0", "y0", "x1", "y1"]].itertuples(index=False):
            outgoing.setdefault((x0, y0), []).append((x1, y1))
        rings = []
        while outgoing:
            start = next(iter(outgoing))
            ring, here, prev_dir = [start], start, None
            while True:
                nexts = outgoing[here]
                if len(nexts) == 1 or prev_dir is None:
                    nxt = nexts[0]
                else:
                    nxt = max(nexts, key=lambda p: turn(prev_dir, (p[0] - here[0], p[1] - here[1])))
                nexts.remove(nxt)
                if not nexts:
                    del outgoing[here]
                prev_dir = (nxt[0] - here[0], nxt[1] - here[1])
                here = nxt
                ring.append(here)
                # Every corner has as many edges in as out, so the walk returns to its start.
                if here == start:
                    break
            # Drop vertices in the middle of straight runs.
            pts = [ring[0]]
            for i in range(1, len(ring) - 1):
                a, b, c = pts[-1], ring[i], ring[i + 1]
                if (b[0] - a[0]) * (c[1] - b[1]) - (b[1] - a[1]) * (c[0] - b[0]) != 0:
                    pts.append(b)
            pts.append(ring[-1])
            rings.append(pts)
        areas = [sum(r[i][0] * r[i + 1][1] - r[i + 1][0] * r[i][1] for i in range(len(r) - 1)) / 2.0 for r in rings]
        big = max(range(len(rings)), key=lambda i: abs(areas[i]))
        sign = 1 if areas[big] > 0 else -1
        shells = [i for i in range(len(rings)) if areas[i] * sign > 0]
        holes = [i for i in range(len(rings)) if areas[i] * sign <= 0]

        def inside(pt, ring):
            x, y, hit = pt[0], pt[1], False
            for i in range(len(ring) - 1):
                (ax, ay), (bx, by) = ring[i], ring[i + 1]
                if (ay > y) != (by > y) and x < ax + (y - ay) * (bx - ax) / (by - ay):
                    hit = not hit
            return hit

        parts = {i: [rings[i]] for i in shells}
        for h in holes:
            # A hole's vertices lie on its shell's cells; test a point just inside the hole ring instead.
            (ax, ay), (bx, by) = rings[h][0], rings[h][1]
            probe = ((ax + bx) / 2 + (by - ay) * 1e-6, (ay + by) / 2 - (bx - ax) * 1e-6)
            owner = next((s for s in shells if inside(probe, rings[s])), shells[0])
            parts[owner].append(rings[h])
        body = [[[{"x": x, "y": y} for x, y in r] for r in parts[s]] for s in shells]
        out.append((rid, int(reg), json.dumps(body)))
    return pd.DataFrame(out, columns=["raster_id", "region_id", "parts_json"])


def region_rings(regions: DataFrame, meta: DataFrame) -> DataFrame:
    """Outline rings of every region: ``raster_id, region_id, geom`` (a polygon struct in map units).

    Regions are spread by a hash of their id over as many groups as their
    raster has tiles, so one Python call traces many small regions and groups
    do not grow with the raster.
    """
    from terrascreen.functions.wkt import PARTS

    groups = meta.select("raster_id", F.ceil(F.col("width").cast("long") * F.col("height") / (TILE * TILE)).alias("_n"))
    edges = region_boundary_edges(regions, meta).join(groups, "raster_id").withColumn(
        "_b", F.pmod(F.xxhash64("region_id"), F.col("_n"))).drop("_n")
    traced = edges.groupBy("raster_id", "_b").applyInPandas(_trace_rings, REGION_RINGS_SCHEMA)
    return traced.select("raster_id", "region_id", F.struct(F.from_json("parts_json", PARTS).alias("parts")).alias("geom"))
