"""Well-known text to nested geometry arrays, with built-in expressions only.

A geometry column is ``struct<kind string, srid int, parts
array<array<array<struct<x double, y double>>>>>``: part, then ring (or path),
then vertex. A polygon part's first ring is its shell and the rest are holes.
A line part holds one path.

Parsing runs in three linear passes, none of which backtracks on long text:
every coordinate pair is replaced by a token to check the bracket structure,
the same pairs are rewritten as JSON string pairs, and ``from_json`` builds the
arrays. Bad text gives a null geometry and an error code instead of failing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NUM = r"[-+]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][-+]?[0-9]+)?"
_PAIR = rf"({_NUM})\s+({_NUM})"
_KEYWORD = r"^\s*([A-Za-z]+)\s*\("
_EMPTY = r"^\s*[A-Za-z]+\s+(?i:EMPTY)\s*$"

VERTEX = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
PARTS = T.ArrayType(T.ArrayType(T.ArrayType(VERTEX)))
GEOMETRY = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("srid", T.IntegerType()),
        T.StructField("parts", PARTS),
    ]
)

_JSON_RINGS = T.ArrayType(T.ArrayType(T.ArrayType(T.StringType())))
_JSON_PARTS = T.ArrayType(_JSON_RINGS)


def _skeleton(body: Column) -> Column:
    """Bracket structure with each coordinate pair as ``P`` and no spaces.

    Commas between tokens are then folded away, so a valid path becomes
    ``R``, a valid polygon body ``Y`` and a valid multi body ``(Y)``.
    """
    s = F.regexp_replace(body, _PAIR, "P")
    s = F.regexp_replace(s, r"\s+", "")
    s = F.replace(s, F.lit("P,"), F.lit(""))
    s = F.replace(s, F.lit("(P)"), F.lit("R"))
    s = F.replace(s, F.lit("R,"), F.lit(""))
    s = F.replace(s, F.lit("(R)"), F.lit("Y"))
    s = F.replace(s, F.lit("Y,"), F.lit(""))
    return s


def _to_vertices(rings_json: Column) -> Column:
    """array<array<array<string>>> of [x, y] text to rings of (x, y) doubles."""
    return F.transform(
        rings_json,
        lambda ring: F.transform(
            ring,
            lambda v: F.struct(
                F.element_at(v, 1).cast("double").alias("x"),
                F.element_at(v, 2).cast("double").alias("y"),
            ),
        ),
    )


def _family(family: str):
    if family == "polygon":
        return "POLYGON", "MULTIPOLYGON", "Y", "(Y)", ("Polygon", "MultiPolygon")
    if family == "line":
        return "LINESTRING", "MULTILINESTRING", "R", "Y", ("LineString", "MultiLineString")
    raise ValueError(f"unknown geometry family {family!r}")


def with_geometry(df, wkt_col: str, srid: int | Column = 4326, family: str = "polygon",
                  geom_col: str = "geom", error_col: str = "geom_error"):
    """Add a parsed geometry column and an error column from WKT text.

    ``family`` is ``"polygon"`` (POLYGON, MULTIPOLYGON) or ``"line"``
    (LINESTRING, MULTILINESTRING); keywords may be in any case. ``error`` is
    null on success, ``'null'`` for null text, ``'empty'`` for blank text or an
    EMPTY geometry and ``'invalid'`` for anything else: other types, bad
    numbers, NaN, wrong nesting, unclosed or short rings, one-vertex paths.
    The geometry is null whenever the error is set.

    The work is split over a few projections so that each large term is
    computed once per row.
    """
    single, multi, single_ok, multi_ok, kinds = _family(family)
    t = F.col(wkt_col)
    df = df.withColumns({
        "_wkt_kw": F.upper(F.regexp_extract(t, _KEYWORD, 1)),
        "_wkt_body": F.regexp_replace(t, _KEYWORD[:-2], ""),
    })
    df = df.withColumn("_wkt_skel", _skeleton(F.col("_wkt_body")))
    df = df.withColumns({
        "_wkt_form": F.when((F.col("_wkt_kw") == single) & (F.col("_wkt_skel") == single_ok), F.lit(1))
        .when((F.col("_wkt_kw") == multi) & (F.col("_wkt_skel") == multi_ok), F.lit(2)),
    })
    json_text = F.translate(F.regexp_replace(F.col("_wkt_body"), _PAIR, '["$1","$2"]'), "()", "[]")
    form = F.col("_wkt_form")
    if family == "polygon":
        parts_json = F.when(form == 1, F.array(F.from_json(json_text, _JSON_RINGS))).when(
            form == 2, F.from_json(json_text, _JSON_PARTS))
    else:
        paths = F.when(form == 1, F.array(F.from_json(json_text, T.ArrayType(T.ArrayType(T.StringType()))))).when(
            form == 2, F.from_json(json_text, _JSON_RINGS))
        parts_json = F.transform(paths, lambda p: F.array(p))
    df = df.withColumn("_wkt_parts", F.transform(parts_json, _to_vertices))

    def ring_ok(ring: Column) -> Column:
        first, last = F.element_at(ring, 1), F.element_at(ring, -1)
        finite = F.forall(ring, lambda v: v["x"].isNotNull() & v["y"].isNotNull() & ~F.isnan(v["x"]) & ~F.isnan(v["y"]))
        if family == "polygon":
            return finite & (F.size(ring) >= 4) & (first["x"] == last["x"]) & (first["y"] == last["y"])
        return finite & (F.size(ring) >= 2)

    parts = F.col("_wkt_parts")
    ok = form.isNotNull() & parts.isNotNull() & F.coalesce(F.forall(parts, lambda p: F.forall(p, ring_ok)), F.lit(False))
    error = (
        F.when(t.isNull(), F.lit("null"))
        .when(t.rlike(r"^\s*$"), F.lit("empty"))
        .when(t.rlike(_EMPTY), F.lit("empty"))
        .when(~ok, F.lit("invalid"))
    )
    df = df.withColumn(error_col, error)
    srid_col = srid if isinstance(srid, Column) else F.lit(srid)
    geom = F.when(
        F.col(error_col).isNull(),
        F.struct(
            F.when(form == 1, F.lit(kinds[0])).otherwise(F.lit(kinds[1])).alias("kind"),
            srid_col.cast("int").alias("srid"),
            parts.alias("parts"),
        ),
    )
    return df.withColumn(geom_col, geom).drop("_wkt_kw", "_wkt_body", "_wkt_skel", "_wkt_form", "_wkt_parts")


def flat_vertices(geom: Column) -> Column:
    """All vertices of a geometry in order, as one array."""
    return F.flatten(F.flatten(geom["parts"]))


def bounds(geom: Column) -> Column:
    """``struct<min_x, min_y, max_x, max_y>`` over all vertices."""
    v = flat_vertices(geom)
    xs = F.transform(v, lambda p: p["x"])
    ys = F.transform(v, lambda p: p["y"])
    return F.struct(
        F.array_min(xs).alias("min_x"), F.array_min(ys).alias("min_y"),
        F.array_max(xs).alias("max_x"), F.array_max(ys).alias("max_y"),
    )
