"""Line proximity: each parcel's nearest transmission line, its voltage and distance.

All counties run in one job. Both layers are projected to a UTM zone (NAD83 /
UTM 17N by default) and measured in metres; the mile figure uses the rounded
factor 0.000621371, and the one-mile cut is applied to those rounded miles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrascreen.functions.text import MILES_PER_METRE, coerce_numeric, nan_to_null, normalize_owner
from terrascreen.operators.proximity import (
    all_within,
    line_segments, measured, nearest_join, nearest_within, polygon_boxes, polygon_edges, segment_columns,
)
from terrascreen.plans.layers import line_layer, parcel_layer
from terrascreen.session import ensure_checkpoint_dir, stored
from terrascreen.sources.curve_layers import CurveLayers, save_curve_layers
from terrascreen.sources.tables import read_table

PROXIMITY_COLUMNS = [
    "parcel_key", "line_key", "parcel_id", "county_id", "county_name", "state_abbr", "owner",
    "calc_acreage", "geom_as_wkt", "voltage_of_closest_line", "distance_to_transmission_line_miles",
]


def _search_radius(miles: float) -> float:
    # A little wider than miles / factor, so the final test on rounded miles decides.
    return miles / MILES_PER_METRE * (1.0 + 1e-9) + 1e-3


def clean_line_voltage(lines: DataFrame) -> DataFrame:
    """Lines narrowed to key, numeric voltage and geometry text.

    The voltage text is trimmed and read only when it is a plain decimal
    number (sign, digits, fraction, exponent); anything else, ``NaN`` and
    ``138kV`` included, is null and flagged, while a sentinel such as
    ``-999999`` passes through as a number.
    """
    volts = coerce_numeric("voltage")
    return lines.select(
        "line_key",
        volts.alias("voltage_of_closest_line"),
        (F.col("voltage").isNotNull() & volts.isNull()).alias("voltage_parse_failed"),
        "geom_wkt",
    )


def line_voltage_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every transmission line with its voltage as a number and a parse-failure flag."""
    return clean_line_voltage(read_table(spark, base_dir, "tx_lines"))


def prepared_lines(lines: DataFrame, srid: int = 26917) -> tuple[DataFrame, DataFrame]:
    """The usable line layer and its projected segments, ready for the grid join.

    Both are checkpointed: the segments feed several branches of the join,
    and without a cut each branch would parse and project the lines again.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    lns = stored(line_layer(lines, keep_unusable=True), "lines").where(F.col("geom").isNotNull())
    return lns, stored(line_segments(lns, "line_key", "geom", srid), "line-segments")


def parsed_parcels(parcels: DataFrame, srid: int = 26917) -> tuple[DataFrame, DataFrame]:
    """Projected edges and boxes of every parcel with a usable geometry.

    The WKT is parsed once; the parsed keys and geometry are checkpointed to
    the session's checkpoint folder before the edges and boxes branch off,
    so the text is not parsed again per branch and a lost executor costs a
    re-read, not a re-parse of the whole table.
    """
    ensure_checkpoint_dir(parcels.sparkSession)
    # The null filter goes after the stored copy: below it, Catalyst would push the filter, and with it the
    # parse, under the table's round-robin spread into the single read task of a one-file table.
    geo = stored(parcel_layer(parcels).select("parcel_key", "geom"), "parcel-geometry").where(F.col("geom").isNotNull())
    return polygon_edges(geo, "parcel_key", "geom", srid), polygon_boxes(geo, "parcel_key", "geom", srid)


def _parcel_attributes(parcels: DataFrame) -> DataFrame:
    return parcels.select(*[nan_to_null(c).alias(c) if c == "calc_acreage" else F.col(c)
                            for c in PROXIMITY_COLUMNS if c in parcels.columns])


def transmission_proximity_frames(
    parcels: DataFrame,
    lines: DataFrame | None,
    miles: float = 1.0,
    srid: int = 26917,
    prepared: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Parcels within ``miles`` of a line, one row per parcel and nearest line.

    Inputs are the raw parcel and line tables; ``prepared`` may carry the
    output of :func:`prepared_lines` instead of ``lines`` when the same lines
    screen many parcel loads. Output columns are :data:`PROXIMITY_COLUMNS`;
    the result is empty and typed when nothing is near.
    """
    lns, segs = prepared if prepared is not None else prepared_lines(lines, srid)
    edges, boxes = parsed_parcels(parcels, srid)
    near = nearest_within(edges, boxes, segs, _search_radius(miles))
    return _with_attributes(near, _parcel_attributes(parcels), lns, miles)


def _with_voltage(near: DataFrame, lines: DataFrame) -> DataFrame:
    # Every line is there; in a left join only the lines can count as the small side, which all tasks get.
    return near.join(lines.select("line_key", "voltage_of_closest_line"), "line_key", "left")


def _with_attributes(near: DataFrame, parcels: DataFrame, lines: DataFrame, miles: float) -> DataFrame:
    near = near.withColumn("distance_to_transmission_line_miles", F.col("distance_m") * F.lit(MILES_PER_METRE)).where(
        F.col("distance_to_transmission_line_miles") <= F.lit(float(miles))
    )
    # Voltages come first, while the rows are short. Parcels are merged: a few of their columns could pass for a small table.
    out = _with_voltage(near, lines).join(parcels.hint("merge"), "parcel_key")
    return out.select(*PROXIMITY_COLUMNS)


def screening_layers(parcels: DataFrame, lines: DataFrame, path: str, max_miles: float = 1.0, srid: int = 26917) -> CurveLayers:
    """Parse and project both raw tables once and store them in the new folder ``path`` for any number of runs.

    :func:`stored_proximity` screens them at any distance up to ``max_miles``, also in a later session
    (``curve_layers.open_curve_layers``).
    """
    lns, segs = prepared_lines(lines, srid)
    kept = [c for c in PROXIMITY_COLUMNS if c in parcels.columns]
    return save_curve_layers(parcel_layer(parcels).select(*kept, "geom"), lns.drop("geom"), segs, path, _search_radius(max_miles), srid)


def stored_proximity(layers: CurveLayers, miles: float = 1.0) -> DataFrame:
    """The rows of :func:`transmission_proximity_frames` from stored layers, whose buckets are joined where they lie."""
    radius = _search_radius(miles)
    if radius > layers.reach_m:
        raise ValueError(f"the layers were stored for runs of up to {layers.reach_m * MILES_PER_METRE:.2f} miles")
    pairs = layers.boxes.join(segment_columns(layers.segments, "line_key", ["cell"]), "cell")
    edges = polygon_edges(layers.parcels, "parcel_key", "geom", layers.srid)
    near = measured(pairs, edges, "parcel_key", "line_key", nearest=True, radius=radius)
    return _with_attributes(near, layers.parcels.drop("geom"), layers.lines, miles)


def transmission_proximity(spark: SparkSession, base_dir: str, miles: float = 1.0) -> DataFrame:
    """Every parcel within a mile of a transmission line, all counties at once."""
    return transmission_proximity_frames(read_table(spark, base_dir, "parcels"), read_table(spark, base_dir, "tx_lines"), miles)


def nearest_line_all_frames(spark: SparkSession, parcels: DataFrame, lines: DataFrame, srid: int = 26917) -> DataFrame:
    """Left join of every parcel row to its nearest line at any range, ties kept.

    Parcels without a usable geometry, or with no line at all, keep one row
    with null line, distance and voltage.
    """
    lns, segs = prepared_lines(lines, srid)
    edges, boxes = parsed_parcels(parcels, srid)
    near = nearest_join(spark, edges, boxes, segs)
    near = _with_voltage(near, lns)
    out = _parcel_attributes(parcels).select("parcel_key", "county_id", "calc_acreage").hint("merge").join(near.hint("merge"), "parcel_key", "left")
    return out.select("parcel_key", "line_key", "distance_m", "voltage_of_closest_line", "county_id", "calc_acreage")


def nearest_line_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every parcel row with its nearest line at any range and the distance in metres."""
    out = nearest_line_all_frames(spark, read_table(spark, base_dir, "parcels"), read_table(spark, base_dir, "tx_lines"))
    return out.select("parcel_key", "line_key", "distance_m", "voltage_of_closest_line")


def line_catchment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per line, the near parcels for which it is the nearest line and their acreage."""
    prox = transmission_proximity(spark, base_dir)
    per_parcel = prox.groupBy("line_key", "parcel_key").agg(
        F.first("calc_acreage").alias("acres"),
        F.min("distance_to_transmission_line_miles").alias("lo"),
        F.max("distance_to_transmission_line_miles").alias("hi"),
    )
    return per_parcel.groupBy("line_key").agg(
        F.count("*").alias("parcels"),
        F.coalesce(F.sum("acres"), F.lit(0.0)).alias("acres"),
        F.min("lo").alias("min_miles"),
        F.max("hi").alias("max_miles"),
    )


def county_proximity_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per county of the county list: near parcels, their acres, closest miles, high-voltage parcels."""
    prox = transmission_proximity(spark, base_dir)
    per_parcel = prox.groupBy("county_id", "parcel_key").agg(
        F.first("calc_acreage").alias("acres"),
        F.min("distance_to_transmission_line_miles").alias("miles"),
        F.max(F.when(F.col("voltage_of_closest_line") >= 230, 1).otherwise(0)).alias("hv"),
    )
    per_county = per_parcel.groupBy("county_id").agg(
        F.count("*").alias("near_parcels"),
        F.sum("acres").alias("near_acres"),
        F.min("miles").alias("min_miles"),
        F.sum("hv").alias("high_voltage_parcels"),
    )
    counties = read_table(spark, base_dir, "counties").select("county_id")
    out = counties.join(per_county, "county_id", "left")
    return out.select(
        "county_id",
        F.coalesce("near_parcels", F.lit(0)).cast("long").alias("near_parcels"),
        F.coalesce("near_acres", F.lit(0.0)).alias("near_acres"),
        "min_miles",
        F.coalesce("high_voltage_parcels", F.lit(0)).cast("long").alias("high_voltage_parcels"),
    )


def voltage_class(v) -> F.Column:
    return (
        F.when(v.isNull() | (v < 0), F.lit("unknown"))
        .when(v < 100, F.lit("<100"))
        .when(v < 200, F.lit("100-199"))
        .when(v < 345, F.lit("200-344"))
        .when(v < 500, F.lit("345-499"))
        .otherwise(F.lit("500+"))
    )


def voltage_class_acreage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-line rows, parcels and acres by voltage class of the nearest line."""
    prox = transmission_proximity(spark, base_dir)
    return prox.groupBy(voltage_class(F.col("voltage_of_closest_line")).alias("voltage_class")).agg(
        F.count("*").alias("row_count"),
        F.countDistinct("parcel_key").alias("parcels"),
        F.sum("calc_acreage").alias("acres"),
    )


def _near_parcels(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per near parcel with its smallest distance."""
    prox = transmission_proximity(spark, base_dir)
    return prox.groupBy("parcel_key").agg(
        F.first("county_id").alias("county_id"),
        F.first("owner").alias("owner"),
        F.first("calc_acreage").alias("calc_acreage"),
        F.min("distance_to_transmission_line_miles").alias("miles"),
    )


def owner_portfolio_near_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Owners ranked by near-line acres held across all counties."""
    near = _near_parcels(spark, base_dir).withColumn("owner_norm", normalize_owner("owner")).where(
        F.col("owner_norm").isNotNull()
    )
    per_owner = near.groupBy("owner_norm").agg(
        F.count("*").alias("parcels"),
        F.sum("calc_acreage").alias("acres"),
        F.countDistinct("county_id").alias("counties"),
    )
    per_owner = stored(per_owner, "owner-acres")
    return per_owner.join(dense_ranks(per_owner, "acres"), F.col("acres").eqNullSafe(F.col("value"))).drop("value")


def dense_ranks(df: DataFrame, col: str) -> DataFrame:
    """``value, rank_no``: the dense rank of each value of ``col``, greatest first and null last.

    The distinct values are dealt into ranges. Each range is numbered by itself and moved on by the sizes of those
    before it, so no task sees all values.
    """
    from pyspark.sql import Window

    order = F.col("value").desc_nulls_last()
    values = stored(df.select(F.col(col).alias("value")).distinct().repartitionByRange(order).withColumn(
        "part", F.spark_partition_id()), "rank-ranges")
    sizes = values.groupBy("part").count()  # one row per range
    before = F.coalesce(F.sum("count").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    numbered = values.withColumn("_no", F.row_number().over(Window.partitionBy("part").orderBy(order)))
    return numbered.join(sizes.select("part", before.alias("_before")), "part").select(
        "value", (F.col("_no") + F.col("_before")).cast("int").alias("rank_no"))


def top_parcels_per_county(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` largest near-line parcels per county."""
    from pyspark.sql import Window

    near = _near_parcels(spark, base_dir).where(F.col("calc_acreage").isNotNull())
    w = Window.partitionBy("county_id").orderBy(F.col("calc_acreage").desc(), F.col("miles").asc(), F.col("parcel_key").asc())
    ranked = near.withColumn("rank_no", F.row_number().over(w).cast("int")).where(F.col("rank_no") <= k)
    return ranked.select("county_id", "rank_no", "parcel_key", "calc_acreage", "miles")


def _nearest_distance_per_parcel(spark: SparkSession, base_dir: str) -> DataFrame:
    all_rows = nearest_line_all_frames(spark, read_table(spark, base_dir, "parcels"), read_table(spark, base_dir, "tx_lines"))
    return all_rows.groupBy("parcel_key").agg(F.first("county_id").alias("county_id"), F.min("distance_m").alias("distance_m"))


def distance_band_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parcels per county in quarter-mile bands of nearest-line distance (band -1: none)."""
    d = _nearest_distance_per_parcel(spark, base_dir)
    miles = F.col("distance_m") * F.lit(MILES_PER_METRE)
    band = F.when(F.col("distance_m").isNull(), F.lit(-1)).otherwise(F.least(F.floor(miles / 0.25), F.lit(20))).cast("int")
    return d.groupBy("county_id", band.alias("band")).agg(F.count("*").alias("parcels"))


def distance_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quartiles and 90th percentile of nearest-line miles per county."""
    d = _nearest_distance_per_parcel(spark, base_dir).where(F.col("distance_m").isNotNull())
    miles = F.col("distance_m") * F.lit(MILES_PER_METRE)
    q = F.percentile_approx(miles, [0.25, 0.5, 0.75, 0.9], 10000)
    agg = d.groupBy("county_id").agg(F.count("*").alias("n"), q.alias("_q"))
    return agg.select("county_id", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p25", "p50", "p75", "p90"])])


def parcel_line_crossings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every (parcel, line) pair at distance exactly 0: the line touches, crosses or lies inside."""
    parcels = read_table(spark, base_dir, "parcels")
    lns, segs = prepared_lines(read_table(spark, base_dir, "tx_lines"))
    edges, boxes = parsed_parcels(parcels)
    # Every crossing line is at the minimum distance 0, so the nearest rows hold them all.
    near = nearest_within(edges, boxes, segs, 1e-6).where(F.col("distance_m") == 0)
    out = _with_voltage(near, lns).join(
        parcels.select("parcel_key", "county_id").hint("merge"), "parcel_key")
    return out.select("parcel_key", "line_key", "county_id", "voltage_of_closest_line")


def corridor_parcels(parcels: DataFrame, lines: DataFrame, names: DataFrame, width_m: float = 60.0) -> DataFrame:
    """Every parcel within half of ``width_m`` of a line, with the distance and the line's name and utility.

    ``parcels`` has one row per parcel. Each line counts by itself, also where several share a path.
    """
    _, segs = prepared_lines(lines)
    edges, boxes = parsed_parcels(parcels)
    near = all_within(edges, boxes, segs, width_m / 2)
    return near.join(names.select("line_key", "line_name", "utility"), "line_key", "left").join(
        parcels.select("parcel_key", "county_id", "parcel_id", "owner").hint("merge"), "parcel_key").select(
        "line_key", "parcel_key", "line_name", "utility", "county_id", "parcel_id", "owner", "distance_m")


def line_corridor_parcels(spark: SparkSession, base_dir: str, width_m: float = 60.0) -> DataFrame:
    """Current parcels and owners in the corridor of every transmission line."""
    from terrascreen.plans.parcels import parcel_upsert

    current = stored(parcel_upsert(spark, base_dir), "current-parcels")
    return corridor_parcels(current, read_table(spark, base_dir, "tx_lines"), read_table(spark, base_dir, "tx_line_names"), width_m)


# DuckDB SQL stating the expected line voltage cleaning, over the tx_lines table.
LINE_VOLTAGE_CLEAN_SQL = r"""
SELECT line_key,
       CASE WHEN regexp_full_match(trim(voltage), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(trim(voltage) AS DOUBLE) END AS voltage_of_closest_line,
       voltage IS NOT NULL
         AND NOT coalesce(regexp_full_match(trim(voltage), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false)
         AS voltage_parse_failed,
       geom_wkt
FROM tx_lines
"""


# ---- Shapefile export --------------------------------------------------------------

SHAPEFILE_ATTRIBUTES = ["parcel_key", "parcel_id", "county_id", "county_name", "state_abbr", "owner", "calc_acreage",
                        "line_key", "voltage_of_closest_line", "distance_to_transmission_line_miles"]


def export_near_line_shapefiles(spark: SparkSession, near: DataFrame, path: str, srid: int = 26917) -> DataFrame:
    """The near-line rows as one Shapefile per county, geometry in the projected CRS, with a ``.prj``.

    Field names longer than ten characters are shortened; the manifest
    (stored and read back, so the files are written once) lists the names.
    """
    from terrascreen.functions.projection import reproject_layer
    from terrascreen.functions.text import county_export_path
    from terrascreen.functions.wkt import with_geometry
    from terrascreen.sources.shapefile import write_shapefiles

    layer = with_geometry(near, "geom_as_wkt", 4326, "polygon").withColumns({
        "geom": reproject_layer(F.col("geom"), srid),
        "export_path": F.regexp_replace(county_export_path(F.col("county_name"), F.col("state_abbr")),
                                        r"\.gpkg$", "_1m.shp"),
    })
    manifest = write_shapefiles(layer.select("export_path", "geom", *SHAPEFILE_ATTRIBUTES), path, "export_path",
                                srid=srid, attributes=SHAPEFILE_ATTRIBUTES)
    manifest.write.parquet(f"{path.rstrip('/')}/_manifest")
    return spark.read.parquet(f"{path.rstrip('/')}/_manifest")


def shapefile_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export near-line parcels per county and slope polygons per raster as Shapefiles; list the files."""
    from terrascreen.plans.crm import scratch_path
    from terrascreen.plans.terrain import export_slope_shapefiles

    path = scratch_path(spark, "shapefile_export")
    near = export_near_line_shapefiles(spark, transmission_proximity(spark, base_dir), path)
    slope = export_slope_shapefiles(spark, read_table(spark, base_dir, "dem_cells"), read_table(spark, base_dir, "dem_meta"), path)
    return near.unionByName(slope)


def screen_and_export(spark: SparkSession, base_dir: str, out_dir: str, miles: float = 1.0, srid: int = 26917) -> DataFrame:
    """The whole screening run: near-line parcels written as a projected GeoPackage layer per county and as CSV.

    The layer goes to ``<out_dir>/layers`` (one file per county, in the UTM
    CRS, file names as the search job uses with a ``_1m`` suffix); the same
    rows without geometry go to ``<out_dir>/csv`` with a header, identifiers
    as text. The rows are stored once under ``<out_dir>/rows`` and read back,
    so the screening is computed once; with nothing near, the result is empty
    and typed and no layer file is written.
    """
    from terrascreen.functions.projection import reproject_layer
    from terrascreen.functions.text import county_export_path
    from terrascreen.functions.wkt import with_geometry
    from terrascreen.plans.crm import write_results_csv
    from terrascreen.sources.geopackage import write_geopackages

    out = out_dir.rstrip("/")
    near = transmission_proximity_frames(read_table(spark, base_dir, "parcels"), read_table(spark, base_dir, "tx_lines"),
                                         miles, srid)
    near.write.parquet(f"{out}/rows")
    rows = spark.read.parquet(f"{out}/rows")
    layer = with_geometry(rows, "geom_as_wkt", 4326, "polygon").withColumns({
        "geom": reproject_layer(F.col("geom"), srid),
        "export_path": F.regexp_replace(county_export_path(F.col("county_name"), F.col("state_abbr")), r"\.gpkg$", "_1m.gpkg"),
    })
    attrs = [c for c in PROXIMITY_COLUMNS if c != "geom_as_wkt"]
    write_geopackages(layer.select("export_path", "geom", *attrs), f"{out}/layers", "export_path", srid=srid,
                      layer="near_lines", attributes=attrs).write.parquet(f"{out}/layers/_manifest")
    write_results_csv(rows, f"{out}/csv")
    return rows
