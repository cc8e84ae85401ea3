"""Parcel layer jobs: filters, geometry checks, reload audits, merges and profiles.

Parcels arrive as county files loaded into one table (``parcels``); a parcel
may be loaded more than once. These jobs narrow, check, merge and describe
that table for all counties at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terrascreen.functions.text import (
    PLAIN_DECIMAL, county_export_path, county_label, nan_to_null, normalize_owner, split_list, state_label,
)
from terrascreen.functions.wkt import bounds, flat_vertices
from terrascreen.operators.geometry import polygon_area, projected_parts
from terrascreen.plans.layers import parcel_layer
from terrascreen.session import ensure_checkpoint_dir, stored
from terrascreen.sources.tables import read_table

SQ_METRES_PER_ACRE = 4046.8564224

# Example parameters used when a job is run without its own.
DEFAULT_COUNTIES = ("11001", "17001")
DEFAULT_OWNERS = "Tobin Hesketh; Oak Oak Inc"
DEFAULT_PARCEL_IDS = "000-00-017-00;000-00-024-00; 000-60-617-00"
DEFAULT_MIN_ACRES = "20"


def _parcels(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "parcels")


# ---- filters -----------------------------------------------------------------------

def filter_county(df: DataFrame, county_ids, col: str = "county_id") -> DataFrame:
    """Rows of the given counties; ids are trimmed and compared exactly. A blank id is an error."""
    ids = [c.strip() for c in county_ids]
    if not ids or any(not c for c in ids):
        raise ValueError("county ids must not be blank")
    return df.where(F.col(col).isin(ids))


def parcels_in_counties(spark: SparkSession, base_dir: str, county_ids=DEFAULT_COUNTIES) -> DataFrame:
    """Parcels of a list of counties, every load included."""
    df = filter_county(_parcels(spark, base_dir), county_ids)
    return df.select("parcel_key", "parcel_id", "county_id", "owner", nan_to_null("calc_acreage").alias("calc_acreage"))


#: Longer owner lists are looked up instead of tested one by one.
LITERAL_OWNERS = 20


def filter_owners(df: DataFrame, owners: str, match: str = "exact", col: str = "owner") -> DataFrame:
    """Rows whose owner matches a ``;``-separated list, ignoring case and outer spaces.

    ``match`` is ``exact`` or ``contains``. ``matched_owner`` is the first
    listed owner that matches (null when the list is empty, which keeps all rows).
    A short list becomes literal conditions, evaluated inside code generation. A long one is joined by the whole name, or
    built into one automaton that finds all names contained in an owner in a single pass over it.
    """
    if match not in ("exact", "contains"):
        raise ValueError(f"unknown match {match!r}")
    wanted = [o.strip() for o in (owners or "").split(";") if o.strip()]
    if not wanted:
        return df.withColumn("matched_owner", F.lit(None).cast("string"))
    own = F.upper(F.trim(F.col(col)))
    if len(wanted) > LITERAL_OWNERS:
        listed = df.sparkSession.createDataFrame(list(enumerate(wanted)), "_no int, matched_owner string").withColumn("_name", F.upper("matched_owner"))
        if match == "exact":
            first = listed.groupBy("_name").agg(F.min_by("matched_owner", "_no").alias("matched_owner"))
            return df.join(first, own == F.col("_name")).drop("_name")
        names = [r["_name"] for r in listed.orderBy("_no").collect()]  # the caller's own list, in capitals as Spark writes them
        return df.withColumn("matched_owner", _first_contained(names, wanted)(own)).where(F.col("matched_owner").isNotNull())
    matched = None
    for o in wanted:
        target = F.upper(F.lit(o))
        cond = (own == target) if match == "exact" else own.contains(target)
        matched = F.when(cond, F.lit(o)) if matched is None else matched.when(cond, F.lit(o))
    return df.withColumn("matched_owner", matched).where(F.col("matched_owner").isNotNull())


def _first_contained(names: list[str], results: list[str]):
    """A function that gives the result of the first of ``names`` that a text contains, if any (Aho and Corasick)."""
    @F.pandas_udf("string")
    def find(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for i, name in reversed(list(enumerate(names))):  # of equal names the first one stays
            automaton.add_word(name, i)
        automaton.make_automaton()
        for texts in parts:
            found = [min((i for _, i in automaton.iter(t)), default=None) if t else None for t in texts]
            yield pd.Series([None if i is None else results[i] for i in found], dtype=object)

    return find


def owner_parcel_lookup(spark: SparkSession, base_dir: str, owners: str = DEFAULT_OWNERS, match: str = "exact") -> DataFrame:
    return filter_owners(_parcels(spark, base_dir), owners, match).select(
        "parcel_key", "parcel_id", "county_id", "owner", "matched_owner")


def filter_parcel_ids(df: DataFrame, ids: str, col: str = "parcel_id") -> DataFrame:
    """Rows whose id is in a ``;``-separated list, compared exactly.

    The list becomes a one-column table and a left semi join, so a very long
    list is hashed once instead of tested value by value.
    """
    spark = df.sparkSession
    wanted = sorted({i.strip() for i in (ids or "").split(";") if i.strip()})
    if not wanted:
        return df
    keys = spark.createDataFrame([(i,) for i in wanted], f"{col} string")
    return df.join(keys, col, "left_semi")


def parcel_id_lookup(spark: SparkSession, base_dir: str, ids: str = DEFAULT_PARCEL_IDS) -> DataFrame:
    return filter_parcel_ids(_parcels(spark, base_dir), ids).select("parcel_key", "parcel_id", "county_id", "loaded_at")


def filter_min_acreage(df: DataFrame, acres: str, col: str = "calc_acreage") -> DataFrame:
    """Rows with acreage at or above a bound given as text; blank means no bound.

    Text that is not a decimal number is an error. Null and NaN acreage never pass a bound.
    """
    text = (acres or "").strip()
    if not text:
        return df
    import re

    if not re.fullmatch(PLAIN_DECIMAL.strip("^$"), text):
        raise ValueError(f"minimum acreage {acres!r} is not a number")
    v = nan_to_null(col)
    return df.where(v.isNotNull() & (v >= F.lit(float(text))))


def parcels_min_acreage(spark: SparkSession, base_dir: str, acres: str = DEFAULT_MIN_ACRES) -> DataFrame:
    return filter_min_acreage(_parcels(spark, base_dir), acres).select("parcel_key", "county_id", "calc_acreage")


# ---- geometry checks ---------------------------------------------------------------

def geometry_report(layer: DataFrame) -> DataFrame:
    """Per parcel: kind, parts, rings, vertices, degree bounds and parse error."""
    g = F.col("geom")
    b = bounds(g)
    return layer.select(
        "parcel_key",
        g["kind"].alias("kind"),
        F.size(g["parts"]).alias("n_parts"),
        F.aggregate(g["parts"], F.lit(0), lambda acc, p: acc + F.size(p)).alias("n_rings"),
        F.size(flat_vertices(g)).alias("n_vertices"),
        b["min_x"].alias("min_x"), b["min_y"].alias("min_y"), b["max_x"].alias("max_x"), b["max_y"].alias("max_y"),
        F.col("geom_error").alias("error"),
    ).withColumns({c: F.when(F.col("error").isNull(), F.col(c)) for c in ("n_parts", "n_rings", "n_vertices")})


def wkt_geometry_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every parcel's geometry parsed, with a reason instead of a failure for bad text."""
    return geometry_report(parcel_layer(_parcels(spark, base_dir)))


def quarantine_parcels(parcels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split parcels into (quarantined rows with reasons, clean layer rows).

    A row is quarantined when its geometry cannot be parsed or its acreage
    is null, NaN or not above zero.
    """
    layer = parcel_layer(parcels)
    acreage_bad = F.col("calc_acreage").isNull() | (F.col("calc_acreage") <= 0)
    reason = F.concat_ws(
        ";",
        F.when(F.col("geom_error").isNotNull(), F.concat(F.lit("geometry_"), F.col("geom_error"))),
        F.when(acreage_bad, F.lit("acreage")),
    )
    # Stored, so that the two halves don't parse the text twice.
    flagged = stored(layer.withColumn("reason", reason), "flagged-parcels")
    return flagged.where(F.col("reason") != ""), flagged.where(F.col("reason") == "").drop("reason")


def parcel_geometry_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store unusable parcels and the clean layer as two tables; lists the unusable ones with the reason."""
    from terrascreen.plans.crm import scratch_path

    path = scratch_path(spark, "checked-parcels")
    write_quarantine(_parcels(spark, base_dir), f"{path}/quarantine", f"{path}/layer")
    return spark.read.parquet(f"{path}/quarantine").select("parcel_key", "county_id", "parcel_id", "reason")


def write_quarantine(parcels: DataFrame, quarantine_path: str, layer_path: str) -> None:
    """Store quarantined rows and clean rows as two Parquet tables."""
    bad, good = quarantine_parcels(parcels)
    bad.drop("geom").write.parquet(quarantine_path)
    good.write.parquet(layer_path)


def reproject_parcels_utm(spark: SparkSession, base_dir: str, srid: int = 26917) -> DataFrame:
    """Projected bounds (UTM metres) of every parsable parcel."""
    layer = parcel_layer(_parcels(spark, base_dir)).where(F.col("geom").isNotNull())
    proj = layer.select("parcel_key", projected_parts("geom", srid).alias("_p"))
    b = bounds(F.struct(F.col("_p").alias("parts")))
    return proj.select(
        "parcel_key", b["min_x"].alias("min_e"), b["min_y"].alias("min_n"),
        b["max_x"].alias("max_e"), b["max_y"].alias("max_n"))


def parcel_area_check(spark: SparkSession, base_dir: str, srid: int = 26917, tolerance: float = 0.1) -> DataFrame:
    """Stated acreage against planar projected area; flags ratios outside 1 +/- tolerance."""
    layer = parcel_layer(_parcels(spark, base_dir)).where(F.col("geom").isNotNull())
    proj = layer.select("parcel_key", "calc_acreage", projected_parts("geom", srid).alias("_p"))
    area = proj.withColumn("area_acres", polygon_area(F.col("_p")) / F.lit(SQ_METRES_PER_ACRE))
    ratio = F.when(F.col("calc_acreage") != 0, F.try_divide(F.col("area_acres"), F.col("calc_acreage")))
    return area.select(
        "parcel_key", "area_acres", "calc_acreage", ratio.alias("ratio"),
    ).withColumn(
        "mismatch",
        F.col("ratio").isNull() | (F.col("ratio") < 1 - tolerance) | (F.col("ratio") > 1 + tolerance),
    )


def county_extents_frame(layer: DataFrame) -> DataFrame:
    b = bounds(F.col("geom"))
    # Parcels without a geometry have no bounds. A filter on them would be pushed below the spread of the rows, and the
    # parse with it.
    return layer.groupBy("county_id").agg(
        F.min(b["min_x"]).alias("min_x"), F.min(b["min_y"]).alias("min_y"),
        F.max(b["max_x"]).alias("max_x"), F.max(b["max_y"]).alias("max_y"),
        F.count("geom").alias("parcels"),
    ).where(F.col("parcels") > 0)


def county_extents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Degree bounding box of each county's parsable parcels."""
    return county_extents_frame(parcel_layer(_parcels(spark, base_dir)))


def county_record_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records, distinct parcels and parsable geometries per county, unknown counties included."""
    layer = parcel_layer(_parcels(spark, base_dir))
    per = layer.groupBy("county_id").agg(
        F.count("*").alias("records"),
        F.count_distinct("parcel_id").alias("distinct_parcels"),
        F.count_if(F.col("geom").isNotNull()).alias("with_geometry"),
    )
    counties = read_table(spark, base_dir, "counties").select("county_id", "county_name", "state_abbr")
    out = counties.join(per, "county_id", "full")
    return out.select(
        "county_id", "county_name", "state_abbr",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("records", "distinct_parcels", "with_geometry")],
    )


def county_export_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export file path of each county, as the per-county files are named."""
    c = read_table(spark, base_dir, "counties")
    return c.select("county_id", county_export_path(F.col("county_name"), F.col("state_abbr")).alias("export_path"))


# ---- reloads and merges ------------------------------------------------------------

def _differs(col: str) -> Column:
    """Whether a group has more than one value, null being one, without keeping them apart."""
    nulls = F.count("*") - F.count(col)
    return F.coalesce(F.min(col) != F.max(col), F.lit(False)) | ((nulls > 0) & (F.count(col) > 0))


def parcel_duplicate_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parcels loaded more than once and how their versions differ."""
    p = _parcels(spark, base_dir)
    agg = p.groupBy("county_id", "parcel_id").agg(
        F.count("*").alias("versions"),
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"),
        _differs("owner").alias("owner_changed"),
        _differs("geom_as_wkt").alias("geometry_changed"),
    )
    return agg.where(F.col("versions") >= 2)


UPSERT_COLUMNS = [
    "county_id", "parcel_id", "parcel_key", "county_name", "state_abbr", "owner", "calc_acreage",
    "geom_as_wkt", "source_file", "loaded_at",
]


def latest_versions(loads: DataFrame, versions_col: str | None = None) -> DataFrame:
    """One row per (county_id, parcel_id): the greatest ``loaded_at``, ties to the greater key.

    ``versions`` counts the rows of the key, or sums ``versions_col`` when the
    input already carries counts (a stored table merged with new loads). The
    result is the same for any order or batching of the loads, and merging a
    load twice only changes the counts it adds.
    """
    latest = F.max_by(F.struct(*[c for c in UPSERT_COLUMNS if c not in ("county_id", "parcel_id")]),
                      F.struct("loaded_at", "parcel_key"))
    count = F.sum(versions_col) if versions_col else F.count("*")
    agg = loads.groupBy("county_id", "parcel_id").agg(latest.alias("_l"), count.alias("versions"))
    return agg.select("county_id", "parcel_id", "_l.*", F.col("versions").cast("long").alias("versions"))


def parcel_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current parcel table: latest load per county and parcel id, with its version count."""
    p = _parcels(spark, base_dir).withColumn("calc_acreage", nan_to_null("calc_acreage"))
    return latest_versions(p.select(*UPSERT_COLUMNS)).select(*UPSERT_COLUMNS, "versions")


def merge_parcel_loads(current: DataFrame | None, merged_keys: DataFrame | None, loads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge new loads into a stored current table keyed by county and parcel id.

    ``merged_keys`` has the ``parcel_key`` of every load merged so far. Those are skipped, so rerunning any load, the
    latest or an older one, changes nothing. Returns the new current table and the new keys to store beside it.
    """
    new = loads.withColumn("calc_acreage", nan_to_null("calc_acreage")).select(*UPSERT_COLUMNS).dropDuplicates(["parcel_key"])
    if current is None or merged_keys is None:
        return latest_versions(new), new.select("parcel_key")
    fresh = new.join(merged_keys, "parcel_key", "left_anti").withColumn("versions", F.lit(1).cast("long"))
    table = latest_versions(current.select(*UPSERT_COLUMNS, "versions").unionByName(fresh), "versions")
    return table, merged_keys.unionByName(fresh.select("parcel_key"))


def ownership_periods(parcels: DataFrame) -> DataFrame:
    """Who owned each parcel when: one row per run of loads with the same normalized owner.

    Loads are taken in order of ``loaded_at``, ties by ``parcel_key``. Loads without an owner are skipped. A period lasts
    until the next one starts; the last has no end.
    """
    parcel = Window.partitionBy("county_id", "parcel_id")
    by_time = parcel.orderBy("loaded_at", "parcel_key")
    known = parcels.select("county_id", "parcel_id", "loaded_at", "parcel_key", normalize_owner("owner").alias("owner_norm")).where(
        F.coalesce("owner_norm", F.lit("")) != "")
    new = (~F.col("owner_norm").eqNullSafe(F.lag("owner_norm").over(by_time))).cast("int")
    runs = known.withColumn("_new", new).withColumn("period_no", F.sum("_new").over(by_time).cast("int"))
    periods = runs.groupBy("county_id", "parcel_id", "period_no").agg(
        F.first("owner_norm").alias("owner_norm"), F.min("loaded_at").alias("valid_from"), F.count("*").alias("loads"))
    return periods.select("county_id", "parcel_id", "period_no", "owner_norm", "valid_from",
                          F.lead("valid_from").over(parcel.orderBy("period_no")).alias("valid_to"), "loads")


def parcel_ownership_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ownership periods of every parcel across its loads."""
    return ownership_periods(_parcels(spark, base_dir))


# DuckDB SQL stating the expected ownership periods, over the parcels table.
PARCEL_OWNERSHIP_HISTORY_SQL = r"""
WITH known AS (
  SELECT county_id, parcel_id, loaded_at, parcel_key, upper(trim(regexp_replace(owner, '\s+', ' ', 'g'))) AS owner_norm
  FROM parcels WHERE trim(regexp_replace(owner, '\s+', ' ', 'g')) <> ''
), marked AS (
  SELECT *, owner_norm IS DISTINCT FROM lag(owner_norm) OVER (PARTITION BY county_id, parcel_id ORDER BY loaded_at, parcel_key) AS fresh
  FROM known
), numbered AS (
  SELECT *, CAST(sum(CAST(fresh AS INT)) OVER (PARTITION BY county_id, parcel_id ORDER BY loaded_at, parcel_key) AS INT) AS period_no
  FROM marked
), periods AS (
  SELECT county_id, parcel_id, period_no, any_value(owner_norm) AS owner_norm, min(loaded_at) AS valid_from, count(*) AS loads
  FROM numbered GROUP BY ALL
)
SELECT county_id, parcel_id, period_no, owner_norm, valid_from,
       lead(valid_from) OVER (PARTITION BY county_id, parcel_id ORDER BY period_no) AS valid_to, loads
FROM periods
"""


# ---- profiles ----------------------------------------------------------------------

def owner_count_approx(spark: SparkSession, base_dir: str, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct normalized owners per county (HyperLogLog++ sketch per county)."""
    p = _parcels(spark, base_dir)
    return p.groupBy("county_id").agg(F.approx_count_distinct(normalize_owner("owner"), rsd).alias("owners_approx"))


def acreage_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of acreage per county; count and max exact."""
    p = _parcels(spark, base_dir).withColumn("a", nan_to_null("calc_acreage")).where(F.col("a").isNotNull())
    q = F.percentile_approx("a", [0.5, 0.9, 0.99], 10000)
    agg = p.groupBy("county_id").agg(F.count("*").alias("n"), q.alias("_q"), F.max("a").alias("max_acres"))
    return agg.select("county_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"), "max_acres")


# ---- export by county --------------------------------------------------------------

#: A county folder gets one file for so many parcels.
ROWS_PER_FILE = 1_000_000


def _folder_value(c: Column) -> Column:
    return F.regexp_replace(c, r"[/\\]", "")


def write_by_county(parcels: DataFrame, path: str) -> None:
    """Store parcels in a state, then county folder tree.

    Only the folders being written are replaced (dynamic partition
    overwrite), so rewriting some counties leaves the others alone. Missing
    values are filed as XX and Unknown; path separators are removed.
    """
    out = parcels.withColumns({
        "state_dir": _folder_value(state_label("state_abbr")),
        "county_dir": _folder_value(county_label("county_name")),
    })
    # Rows of a county are brought together, so that folders get few files; a large one is shared out over several tasks.
    folder = ["state_dir", "county_dir"]
    tasks = stored(out.groupBy(*folder).agg(F.ceil(F.count("*") / ROWS_PER_FILE).alias("_files")), "county-sizes")
    plain = [f.name for f in parcels.schema if not isinstance(f.dataType, (T.StructType, T.ArrayType, T.MapType))]
    spread = F.pmod(F.xxhash64(*plain), F.col("_files"))
    out = out.join(tasks, folder).withColumn("_file", spread).repartition(
        int(parcels.sparkSession.conf.get("spark.sql.shuffle.partitions")), *folder, "_file").drop("_files", "_file")
    out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("state_dir", "county_dir").parquet(path)


def county_folder_report(spark: SparkSession, path: str) -> DataFrame:
    """Per written folder: filed state and county, export file path, record count."""
    # Folder values are text; named in the schema, partition discovery doesn't turn them into numbers.
    written = spark.read.schema("parcel_key long, state_dir string, county_dir string").parquet(path)
    agg = written.groupBy("state_dir", "county_dir").agg(F.count("*").alias("record_count"))
    return agg.select(
        F.col("state_dir").alias("state_abbr"), F.col("county_dir").alias("county_name"),
        county_export_path(F.col("county_dir"), F.col("state_dir")).alias("export_path"), "record_count",
    )


def parcel_county_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every parcel under its state and county folder, and each county's GeoPackage; report what each folder received."""
    from terrascreen.plans.crm import scratch_path

    path = scratch_path(spark, "parcels_by_county")
    write_by_county(_parcels(spark, base_dir), f"{path}/rows")
    export_county_geopackages(spark, _parcels(spark, base_dir), f"{path}/layers")
    return county_folder_report(spark, f"{path}/rows")


# ---- assemblages -------------------------------------------------------------------

# Parcels of one owner this close (metres, projected) count as adjoining.
ADJOINING_GAP_M = 0.5


def parcel_assemblages(spark: SparkSession, current: DataFrame, gap: float = ADJOINING_GAP_M, srid: int = 26917) -> DataFrame:
    """Adjoining parcels of the same county and owner grouped into assemblages.

    ``current`` is the current parcel table (one row per parcel). Parcels with
    a usable geometry and a non-blank owner take part; the owner is compared
    trimmed, with inner white space collapsed and upper-cased. Links are
    pairs within ``gap`` metres (touching, overlapping or one inside the
    other); an assemblage is a connected set of links of any length, named by
    its smallest ``parcel_key``. Output: ``parcel_key, assemblage_id,
    members, total_acres``, one row per taking part parcel.
    """
    from terrascreen.operators.adjacency import near_pairs
    from terrascreen.operators.graph import connected_components
    from terrascreen.operators.proximity import polygon_edges

    layer = parcel_layer(current).withColumn("owner_norm", normalize_owner("owner")).where(
        F.col("geom").isNotNull() & F.col("owner_norm").isNotNull())
    layer = layer.withColumn("grp", F.concat_ws("\u0001", "county_id", "owner_norm")).select(
        "parcel_key", "county_id", "grp", "calc_acreage", "geom")
    # Parsed once and stored: the edges, the links and the members all read it.
    ensure_checkpoint_dir(spark)
    layer = stored(layer, "assemblage-parcels")
    edges = polygon_edges(layer.select("parcel_key", "grp", "geom"), "parcel_key", "geom", srid)
    pairs = near_pairs(edges.join(layer.select("parcel_key", "grp"), "parcel_key"), "grp", "parcel_key", gap)
    links = pairs.join(layer.select(F.col("parcel_key").alias("a"), "county_id"), "a").select(
        F.col("county_id").alias("g"), F.col("a").alias("u"), F.col("b").alias("v"))
    labels = connected_components(spark, links).select(F.col("node").alias("parcel_key"), F.col("label"))
    members = layer.select("parcel_key", "calc_acreage").join(labels, "parcel_key", "left").withColumn(
        "assemblage_id", F.coalesce("label", "parcel_key"))
    sizes = members.groupBy("assemblage_id").agg(
        F.count("*").alias("members"), F.sum("calc_acreage").alias("total_acres"))
    return members.join(sizes, "assemblage_id").select("parcel_key", "assemblage_id", "members", "total_acres")


def adjacent_parcel_assemblage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Assemblages of adjoining same-owner parcels over the current parcel table."""
    return parcel_assemblages(spark, parcel_upsert(spark, base_dir))


# ---- GeoPackage export -------------------------------------------------------------

EXPORT_ATTRIBUTES = ["parcel_key", "parcel_id", "county_id", "county_name", "state_abbr", "owner", "calc_acreage"]


def export_county_geopackages(spark: SparkSession, parcels: DataFrame, path: str) -> DataFrame:
    """Each county's parcel layer as its own GeoPackage (EPSG:4326), files named as the search job names them.

    Writes once, now, and returns the stored manifest: ``export_path, part,
    path, features, bytes``. Parcels whose geometry does not parse are kept
    with an empty geometry, as the layer holds every record.
    """
    from terrascreen.sources.geopackage import write_geopackages

    layer = parcel_layer(parcels).withColumn(
        "export_path", county_export_path(F.col("county_name"), F.col("state_abbr")))
    manifest = write_geopackages(layer.select("export_path", "geom", *EXPORT_ATTRIBUTES), path, "export_path",
                                 attributes=EXPORT_ATTRIBUTES)
    manifest.write.parquet(f"{path.rstrip('/')}/_manifest")
    return spark.read.parquet(f"{path.rstrip('/')}/_manifest")


def geopackage_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export every county's parcels as GeoPackages and list the files written."""
    from terrascreen.plans.crm import scratch_path

    return export_county_geopackages(spark, _parcels(spark, base_dir), scratch_path(spark, "geopackage_export"))


# DuckDB SQL stating the expected current parcel table, over the parcels table.
PARCEL_UPSERT_SQL = """
SELECT county_id, parcel_id, parcel_key, county_name, state_abbr, owner,
       CASE WHEN isnan(calc_acreage) THEN NULL ELSE calc_acreage END AS calc_acreage,
       geom_as_wkt, source_file, loaded_at,
       count(*) OVER (PARTITION BY county_id, parcel_id) AS versions
FROM parcels
QUALIFY row_number() OVER (PARTITION BY county_id, parcel_id ORDER BY loaded_at DESC, parcel_key DESC) = 1
"""


# DuckDB SQL stating the expected rows of the minimum acreage filter at its default bound of 20 acres.
PARCELS_MIN_ACREAGE_SQL = """
SELECT parcel_key, county_id, calc_acreage
FROM parcels
WHERE calc_acreage >= 20 AND NOT isnan(calc_acreage)
"""
