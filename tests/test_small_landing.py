"""Every job over one small landing folder, against results worked out by hand.

All rows are made up. On the equator beside the central meridian of UTM zone 17, 0.01 degrees of longitude are
1,112.75 m and 0.01 degrees of latitude 1,105.30 m, which gives the distances and areas below.
"""

import datetime as dt
import json
import math

import pytest

from terrascreen.operators.raster import mosaic
from terrascreen.plans import crm, parcels, proximity

DAY = dt.datetime(2024, 1, 1)
EAST_M, NORTH_M, MILES = 1112.75, 1105.30, 1112.75 * 0.000621371
FLAT, SIDE, TOP, INNER = [math.hypot(a, b) for a, b in ((12, 20), (24, 20), (12, 40), (24, 40))]


def _box(x0, x1, y0=0.0, y1=0.01):
    return f"POLYGON (({x0} {y0}, {x1} {y0}, {x1} {y1}, {x0} {y1}, {x0} {y0}))"


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("landing")

    def write(name, schema, rows):
        spark.createDataFrame(rows, schema).write.parquet(str(folder / f"{name}.parquet"))

    write("counties", "county_id string, county_name string, state_abbr string",
          [("00001", "A/B", "QA"), ("00002", "St. X", "QA"), ("00009", "None", "")])
    near, across, far = _box(-80.99, -80.98), _box(-81.005, -80.995), _box(-80.90, -80.89)
    write("parcels", "parcel_key long, parcel_id string, county_id string, county_name string, state_abbr string, owner string, "
                     "calc_acreage double, geom_as_wkt string, source_file string, feature_id long, loaded_at timestamp",
          [(k, p, c, "A", "QA", o, a, g, "f", k, DAY) for k, p, c, o, a, g in [
              (1, "p1", "00001", "Ann", 10.0, near), (2, "p2", "00001", " ann ", 20.0, across),
              (3, "p3", "00002", "Bo", float("nan"), far), (4, "p4", "00003", None, 5.0, "POLYGON EMPTY")]])
    # Two lines share one path down the central meridian; the third has no known CRS.
    path = "LINESTRING (-81 -0.02, -81 0.03)"
    write("tx_lines", "line_key long, voltage string, status string, geom_wkt string, srid int, updated_at timestamp",
          [(1, "138", None, path, 4326, DAY), (2, " 345 ", None, path, 4326, DAY),
           (3, "500", None, "LINESTRING (-80.9 0, -80.9 1)", None, DAY)])
    # Elevation rises by 3 a row and 5 a column on r1, which covers parcel 1; r2 lies elsewhere.
    meta = [("r1", 4, 4, 4326, -32768.0, -80.99, 0.01, 0.0025, -0.0025), ("r2", 2, 1, 4326, -32768.0, -70.0, 10.0, 0.0025, -0.0025)]
    cells = [("r1", r, c, 3 * r + 5 * c) for r in range(4) for c in range(4)] + [("r2", 0, 0, -32768), ("r2", 5, 0, 7)]
    for prefix in ("", "site_"):
        write(f"{prefix}dem_meta", "raster_id string, width int, height int, srid int, nodata double, origin_x double, "
                                   "origin_y double, step_x double, step_y double", meta)
        write(f"{prefix}dem_cells", "raster_id string, row_idx int, col_idx int, elevation short", cells)
    write("crm_column_map", "source_column string, crm_column_id string, column_type string",
          [("parcel_id", "name", "name"), ("owner", "own", "text"), ("calc_acreage", "acres", "number"),
           ("county_id", "county", "text"), ("notes", "notes", "long_text"), ("state_abbr", "state", "dropdown"),
           ("distance_to_transmission_line_miles", "miles", "number")])
    write("crm_import_rows", "row_key long, batch_id string, row_no int, county_id string, county_name string, state_abbr string, "
                             "owner string, parcel_id string, calc_acreage string, voltage_of_closest_line string, "
                             "distance_to_transmission_line_miles string, notes string, imported_at timestamp",
          [(1, "b1", 0, "1", None, "QA", "Ann", "p1", "1e7", "138", "0.000015", 'say "hi"', DAY),
           (2, "b1", 1, "0-1", "A", "QA", None, None, "", None, None, None, DAY),
           (3, "b2", 0, None, "A", "", "Bo", "p3", "abc", None, "-1", "", DAY)])
    item = '{"data":{"create_item":{"id":"%s"}}}'
    write("crm_responses", "response_id long, row_key long, attempt int, http_status int, body string, sent_at timestamp",
          [(1, 1, 1, 500, "busy", DAY), (2, 1, 2, 200, item % 7, DAY), (3, 1, 3, 200, item % 6, DAY),
           (4, 2, 1, 200, '{"data":{"create_item":null}}', DAY)])
    write("search_requests", "request_id string, county_id string, owner_filter string, parcel_id_filter string, min_acreage string, "
                             "requested_at timestamp",
          [("s1", " 00001", "ANN;", "", "5", DAY), ("s2", "00001", " ann;", "", " 5", DAY + dt.timedelta(1)),
           ("s3", "00001", "", "", "x", DAY), ("s4", "00001", "", "", "", DAY)])
    rec = {"parcel_id": "p1", "county_id": "00001", "county_name": "A", "state_abbr": "QA", "owner": "Ann", "calc_acreage": 10.0}
    found = [{**rec, "geom_as_wkt": near}, rec, {**rec, "geom_as_wkt": near, "calc_acreage": "NaN"},
             {**rec, "geom_as_wkt": near, "owner": "Bo"}]
    body = json.dumps({"count": 4, "results": found})
    write("parcel_pages", "request_id string, page int, http_status int, fetched_at timestamp, body string",
          [(s, 1, 200, DAY, body) for s in ("s1", "s2", "s3")] + [("s4", 1, 500, DAY, None)])
    return str(folder)


def _check(df, columns, want):
    """The rows of ``df`` equal ``want`` in any order, doubles to one part in a hundred thousand."""
    got = sorted((tuple(r) for r in df.select(*columns.split()).collect()), key=repr)
    assert len(got) == len(want), got
    for row, expected in zip(got, sorted(want, key=repr)):
        for a, b in zip(row, expected, strict=True):
            assert (a == pytest.approx(b, rel=1e-5, abs=1e-9)) if isinstance(b, float) else a == b, (row, expected)


NEAR = [
    (proximity.transmission_proximity, "parcel_key line_key voltage_of_closest_line",
     [(1, 1, 138.0), (1, 2, 345.0), (2, 1, 138.0), (2, 2, 345.0)]),
    (proximity.nearest_line_all, "parcel_key line_key distance_m",
     [(1, 1, EAST_M), (1, 2, EAST_M), (2, 1, 0.0), (2, 2, 0.0), (3, 1, 11127.52), (3, 2, 11127.52), (4, None, None)]),
    (proximity.line_catchment, "line_key parcels acres min_miles max_miles", [(1, 2, 30.0, 0.0, MILES), (2, 2, 30.0, 0.0, MILES)]),
    (proximity.county_proximity_summary, "county_id near_parcels near_acres min_miles high_voltage_parcels",
     [("00001", 2, 30.0, 0.0, 2), ("00002", 0, 0.0, None, 0), ("00009", 0, 0.0, None, 0)]),
    (proximity.voltage_class_acreage, "voltage_class row_count parcels acres", [("100-199", 2, 2, 30.0), ("345-499", 2, 2, 30.0)]),
    (proximity.owner_portfolio_near_lines, "owner_norm parcels acres counties rank_no", [("ANN", 2, 30.0, 1, 1)]),
    (proximity.top_parcels_per_county, "county_id rank_no parcel_key miles", [("00001", 1, 2, 0.0), ("00001", 2, 1, MILES)]),
    (proximity.distance_band_histogram, "county_id band parcels",
     [("00001", 0, 1), ("00001", 2, 1), ("00002", 20, 1), ("00003", -1, 1)]),
    (proximity.distance_quantiles_approx, "county_id n p25 p90", [("00001", 2, 0.0, MILES), ("00002", 1, 6.914318, 6.914318)]),
    (proximity.parcel_line_crossings, "parcel_key line_key county_id", [(2, 1, "00001"), (2, 2, "00001")]),
]
PARCELS = [
    (lambda s, f: parcels.parcels_in_counties(s, f, [" 00002 "]), "parcel_key calc_acreage", [(3, None)]),
    (lambda s, f: parcels.owner_parcel_lookup(s, f, "x; ANN;"), "parcel_key matched_owner", [(1, "ANN"), (2, "ANN")]),
    (lambda s, f: parcels.parcel_id_lookup(s, f, "p4;P1; p4"), "parcel_key", [(4,)]),
    (parcels.county_export_paths, "county_id export_path",
     [("00001", "QA/AB QA/ABCoQA.gpkg"), ("00002", "QA/St. X QA/St. XCoQA.gpkg"), ("00009", "XX/None XX/NoneCoXX.gpkg")]),
    (parcels.parcel_duplicate_report, "parcel_id", []),
    (parcels.wkt_geometry_parse, "parcel_key kind n_parts n_rings n_vertices min_x",
     [(1, "Polygon", 1, 1, 5, -80.99), (2, "Polygon", 1, 1, 5, -81.005), (3, "Polygon", 1, 1, 5, -80.9), (4, None, None, None, None, None)]),
    (parcels.reproject_parcels_utm, "parcel_key min_e min_n max_n",
     [(1, 500000 + EAST_M, 0.0, NORTH_M), (2, 500000 - EAST_M / 2, 0.0, NORTH_M), (3, 511127.52, 0.0, NORTH_M)]),
    (parcels.parcel_area_check, "parcel_key area_acres calc_acreage mismatch",
     [(k, EAST_M * NORTH_M / 4046.8564224, a, True) for k, a in ((1, 10.0), (2, 20.0), (3, None))]),
    (parcels.county_extents, "county_id min_x min_y max_x max_y parcels",
     [("00001", -81.005, 0.0, -80.98, 0.01, 2), ("00002", -80.9, 0.0, -80.89, 0.01, 1)]),
    (parcels.county_record_counts, "county_id county_name records distinct_parcels with_geometry",
     [("00001", "A/B", 2, 2, 2), ("00002", "St. X", 1, 1, 1), ("00003", None, 1, 1, 0), ("00009", "None", 0, 0, 0)]),
    (parcels.owner_count_approx, "county_id owners_approx", [("00001", 1), ("00002", 1), ("00003", 0)]),
    (parcels.acreage_quantiles_approx, "county_id n p50 max_acres", [("00001", 2, 10.0, 20.0), ("00003", 1, 5.0, 5.0)]),
    (parcels.parcel_county_export, "state_abbr county_name export_path record_count", [("QA", "A", "QA/A QA/ACoQA.gpkg", 4)]),
    (parcels.adjacent_parcel_assemblage, "parcel_key members", [(1, 1), (2, 1), (3, 1)]),
]


def test_payload_values(spark, landing):
    got = {r["row_key"]: (r["item_name"], json.loads(r["column_values"])) for r in crm.crm_payloads(spark, landing).collect()}
    assert got == {
        1: ("p1", {"own": "Ann", "acres": "10000000.0", "county": "00001", "notes": {"text": 'say "hi"'}, "state": {"labels": ["QA"]},
                   "miles": "1.5e-05"}),
        2: ("", {"own": "", "acres": "", "county": "00001", "notes": "", "state": {"labels": ["QA"]}, "miles": ""}),
        3: ("p3", {"own": "Bo", "acres": "0", "county": "00000", "notes": "", "state": "", "miles": "-1.0"}),
    }


@pytest.mark.parametrize("tile", [3, 256])
def test_rasters_on_one_plane_give_that_plane(spark, tile):
    schema = "raster_id string, width int, height int, origin_x double, origin_y double, step_x double, step_y double"
    rasters = [("a", 7, 5, 0.3, 4.9, 1.0, -1.0), ("b", 6, 6, 3.75, 8.2, 0.8, -0.8)]

    def plane(x, y):
        return 2.0 * x - 3.0 * y + 100.0

    cells = [(n, r, c, plane(ox + (c + 0.5) * sx, oy + (r + 0.5) * sy))
             for n, w, h, ox, oy, sx, sy in rasters for r in range(h) for c in range(w)]
    got = mosaic(spark.createDataFrame(cells, "raster_id string, row_idx int, col_idx int, value double"),
                 spark.createDataFrame(rasters, schema), 0.5, tile).collect()
    # Centres of the grid that lie between the outermost cell centres of each raster.
    want = {}
    for _, w, h, ox, oy, sx, sy in rasters:
        for i in range(40):
            for j in range(40):
                u, v = ((j + 0.5) * 0.5 - ox) / sx - 0.5, ((i + 0.5) * 0.5 - oy) / sy - 0.5
                if -1e-9 <= u <= w - 1 + 1e-9 and -1e-9 <= v <= h - 1 + 1e-9:
                    want[i, j] = want.get((i, j), 0) + 1
    assert {(r["row_idx"], r["col_idx"]): r["rasters"] for r in got} == want
    for r in got:
        assert r["elevation"] == pytest.approx(plane((r["col_idx"] + 0.5) * 0.5, (r["row_idx"] + 0.5) * 0.5))
