"""Hand-worked cases for inputs that are easy to get wrong. All rows are made up."""

import datetime as dt
import json
import os

import pandas as pd
import pytest
from terrascreen.plans import crm, parcels, proximity, terrain


def test_only_strict_json_with_an_item_is_a_success(spark):
    bodies = ['{"data":{"create_item":{"id":"7"}}}', '{"data":{"create_item":{"id":"7"}}} trailing', "{'data':{'create_item':{'id':'7'}}}",
              '{"data":{"create_item":"{x}"}}', '{"data":{"create_item":{}}}', '{"data":null}', None, '{"data":{"create_item":{"id":8}}}', "[1]"]
    t = dt.datetime(2024, 1, 1)
    rows = spark.createDataFrame([(i, i, 1, 200, b, t) for i, b in enumerate(bodies)],
                                 "response_id long, row_key long, attempt int, http_status int, body string, sent_at timestamp")
    got = {r["response_id"]: (r["success"], r["item_id"], r["reason"]) for r in crm.classify_delivery(rows).collect()}
    bad, none = (False, None, "bad_json"), (False, None, "no_item")
    assert got == {0: (True, "7", None), 1: bad, 2: bad, 3: none, 4: none, 5: none, 6: bad, 7: (True, "8", None), 8: none}


def test_payload_text_keeps_every_line_separator(spark):
    from pyspark.sql import functions as F

    texts = ["a b", "a\u0085b", "a\nb", "[x]", 'q"q']
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(crm.payload_value(F.col("t"), "text")).collect()]
    assert [json.loads(g) for g in got] == texts


def _loads(spark, rows):
    rows = [(c, p, k, "N", "S", o, 1.0, None, "f", dt.datetime(2024, 1, d)) for c, p, k, o, d in rows]
    return spark.createDataFrame(rows, "county_id string, parcel_id string, parcel_key long, county_name string, state_abbr string, "
                                       "owner string, calc_acreage double, geom_as_wkt string, source_file string, loaded_at timestamp")


def test_rerunning_an_older_load_changes_nothing(spark):
    old, new = _loads(spark, [("1", "p", 1, "A", 1)]), _loads(spark, [("1", "p", 2, "B", 2)])
    table, keys = parcels.merge_parcel_loads(None, None, old)
    table, keys = parcels.merge_parcel_loads(table, keys, new)
    again, _ = parcels.merge_parcel_loads(table, keys, old)
    assert [(r["parcel_key"], r["versions"]) for r in again.collect()] == [(2, 2)]


def test_ownership_periods(spark):
    rows = [("1", "p", 1, "Ann", 1), ("1", "p", 2, " ANN ", 2), ("1", "p", 3, None, 3), ("1", "p", 4, "Bo", 4), ("1", "p", 5, " ", 5),
            ("1", "p", 6, "ann", 6), ("1", "q", 7, None, 1)]
    got = [(r["period_no"], r["owner_norm"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day, r["loads"])
           for r in parcels.ownership_periods(_loads(spark, rows)).orderBy("period_no").collect()]
    assert got == [(1, "ANN", 1, 4, 2), (2, "BO", 4, 6, 1), (3, "ANN", 6, None, 1)]


def test_dense_ranks_over_many_ranges(spark):
    values = [float(i * 7 % 50) for i in range(200)] + [None]
    got = {r["value"]: r["rank_no"] for r in proximity.dense_ranks(spark.createDataFrame([(v,) for v in values], "v double"), "v").collect()}
    assert got == {**{float(v): 50 - v for v in range(50)}, None: 51}


def test_warp_keeps_all_rows_across_the_central_meridian(spark):
    # One degree around 81 W at 40 N: the lowest row lies further south on the meridian than at the corners.
    meta = spark.createDataFrame([("r", 100, 100, 4326, -32768.0, -81.5, 41.0, 0.01, -0.01)],
                                 "raster_id string, width int, height int, srid int, nodata double, origin_x double, origin_y double, step_x double, step_y double")
    cells = spark.createDataFrame(pd.DataFrame([("r", i, j, float(i)) for i in range(100) for j in range(100)], columns=["raster_id", "row_idx", "col_idx", "value"]))
    _, grid = terrain.warp_to_utm(cells, meta, cell_size=30.0)
    row = grid.collect()[0]
    south = row["origin_y"] + row["height"] * row["step_y"]
    assert south <= 4427757.3  # northing of 40 N on the central meridian


def test_a_plain_filter_moves_no_rows(spark, sf001):
    plan = parcels.parcels_min_acreage(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


@pytest.mark.parametrize("match", ["exact", "contains"])
def test_long_owner_lists_match_as_short_ones_do(spark, sf001, match):
    from terrascreen.plans.parcels import LITERAL_OWNERS, filter_owners
    from terrascreen.sources.tables import read_table

    parcels = read_table(spark, sf001, "parcels").select("parcel_key", "owner")
    known = sorted({r.owner.strip() for r in parcels.collect() if r.owner and r.owner.strip() and ";" not in r.owner})[::7][:12]
    short = [*known, "oak", "Oak Oak Inc", "HOLDINGS", "oak oak inc"]
    assert len(short) <= LITERAL_OWNERS
    want = sorted(map(tuple, filter_owners(parcels, ";".join(short), match).collect()))
    rest = [f"Nobody of that name {i}" for i in range(10_000)]
    got = filter_owners(parcels, ";".join(short + rest), match).select("parcel_key", "owner", "matched_owner")
    assert want and sorted(map(tuple, got.collect())) == want
