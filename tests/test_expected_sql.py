"""Jobs compared with SQL that states their expected result, run by DuckDB over the same Parquet tables."""

import datetime as dt
import math
import os

import duckdb
import pytest

from terrascreen.plans import parcels, proximity


def _duck(folder, sql, tables):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _norm(rows):
    def v(x):
        if isinstance(x, dt.datetime) and x.tzinfo is not None:
            return x.astimezone(dt.timezone.utc).replace(tzinfo=None)
        if isinstance(x, float):
            return None if math.isnan(x) else round(x, 9)
        return x
    return sorted((tuple(v(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_line_voltage_clean(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    got = [tuple(r) for r in proximity.line_voltage_clean(spark, base).collect()]
    assert _norm(got) == _norm(_duck(base, proximity.LINE_VOLTAGE_CLEAN_SQL, ["tx_lines"]))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_parcel_upsert(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    df = parcels.parcel_upsert(spark, base)
    got = [tuple(r) for r in df.collect()]
    want = _duck(base, parcels.PARCEL_UPSERT_SQL, ["parcels"])
    assert _norm(got) == _norm(want)


def test_voltage_text_cases(spark):
    # Made-up voltage texts covering each rule.
    rows = [(1, " 138 "), (2, "138kV"), (3, "NaN"), (4, "-999999"), (5, "1_000"), (6, None), (7, "1e3"), (8, ".5")]
    lines = spark.createDataFrame([(k, v, "LINESTRING (0 0, 1 1)") for k, v in rows], "line_key long, voltage string, geom_wkt string")
    got = {r.line_key: (r.voltage_of_closest_line, r.voltage_parse_failed)
           for r in proximity.clean_line_voltage(lines).collect()}
    assert got == {1: (138.0, False), 2: (None, True), 3: (None, True), 4: (-999999.0, False),
                   5: (None, True), 6: (None, False), 7: (1000.0, False), 8: (0.5, False)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql,tables", [
    ("parcels_min_acreage", "PARCELS_MIN_ACREAGE_SQL", ["parcels"]),
    ("county_id_normalize", "COUNTY_ID_NORMALIZE_SQL", ["crm_import_rows"]),
    ("dem_nodata_mask", "DEM_NODATA_MASK_SQL", ["dem_cells", "dem_meta"]),
    ("delivery_classification", "DELIVERY_CLASSIFICATION_SQL", ["crm_responses"]),
])
def test_simple_jobs(spark, data_dir, folder, job, sql, tables):
    from terrascreen.plans import crm, terrain

    module = {"parcels_min_acreage": parcels, "county_id_normalize": crm, "dem_nodata_mask": terrain,
              "delivery_classification": crm}[job]
    base = os.path.join(data_dir, folder)
    got = [tuple(r) for r in getattr(module, job)(spark, base).collect()]
    assert _norm(got) == _norm(_duck(base, getattr(module, sql), tables))
