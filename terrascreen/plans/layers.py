"""The parcel and line layers every job starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrascreen.functions.text import coerce_numeric, nan_to_null
from terrascreen.functions.wkt import with_geometry

PARCEL_COLUMNS = [
    "parcel_key", "parcel_id", "county_id", "county_name", "state_abbr", "owner",
    "calc_acreage", "geom_as_wkt",
]


def parcel_layer(parcels: DataFrame) -> DataFrame:
    """Parcels with ``geom`` (EPSG:4326 polygons, null when unusable) and ``geom_error``.

    ``calc_acreage`` NaN becomes null on entry, so later bounds never see it.
    """
    # Parsing costs far more per row than reading, so rows are spread first, whatever files they lie in. Only the columns
    # that the caller goes on to use are moved. Rows without a key go by all they have, so that missing text is no hot key.
    parcels = parcels.repartition(*["parcel_key"] if "parcel_key" in parcels.columns else parcels.columns)
    return with_geometry(parcels.withColumn("calc_acreage", nan_to_null("calc_acreage")), "geom_as_wkt", 4326, "polygon")


def line_layer(lines: DataFrame, keep_unusable: bool = False) -> DataFrame:
    """Lines in EPSG:4326 with a numeric ``voltage_of_closest_line``.

    Lines whose ``srid`` is not 4326 (missing included) and lines whose text
    is not a LINESTRING or MULTILINESTRING are left out; with
    ``keep_unusable`` the latter stay, with a null ``geom``, for a caller that
    filters after storing the parsed layer.
    """
    kept = lines.where(F.col("srid") == 4326).repartition("line_key").select(
        "line_key", coerce_numeric("voltage").alias("voltage_of_closest_line"), "geom_wkt")
    parsed = with_geometry(kept, "geom_wkt", 4326, "line").select("line_key", "voltage_of_closest_line", "geom")
    return parsed if keep_unusable else parsed.where(F.col("geom").isNotNull())
