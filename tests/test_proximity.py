"""Nearest-line join: hand-worked cases in metres and a brute force on the tables."""

import math
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from terrascreen.functions.wkt import with_geometry
from terrascreen.operators import proximity as operators
from terrascreen.operators.proximity import nearest_join, nearest_within
from terrascreen.plans.proximity import nearest_line_all, transmission_proximity

MILE_M = 1 / 0.000621371


def _box(x0, y0, x1, y1):
    return [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]


# Parcels as lists of parts, each a list of rings (already in metres).
PARCELS = {
    1: [[_box(100, 100, 200, 200)]],
    2: [[_box(400, 100, 600, 200)]],
    3: [[_box(-50, 400, 50, 500)]],
    4: [[_box(20000, 0, 20100, 100)]],
    5: [[_box(40000, 0, 40200, 200), _box(40050, 50, 40150, 150)]],
    6: [[_box(-900, 0, -800, 100)], [_box(1050, 0, 1100, 100)]],
    7: [[_box(-1709, 0, -1609, 100)]],
    8: [[_box(-1710, 0, -1610, 100)]],
    9: [[_box(-3100, 5000, -3000, 5100)]],
}
LINES = {
    1: [(0, 0), (0, 1000)],
    2: [(1000, 0), (1000, 1000)],
    3: [(20040, 50), (20060, 50)],
    4: [(40090, 100), (40110, 100)],
}
EXPECTED_NEAREST = {
    1: {1: 100.0}, 2: {1: 400.0, 2: 400.0}, 3: {1: 0.0}, 4: {3: 0.0}, 5: {4: 40.0},
    6: {2: 50.0}, 7: {1: 1609.0}, 8: {1: 1610.0}, 9: {1: 5000.0},
}


def _frames(spark):
    edges, boxes, segs = [], [], []
    for k, parts in PARCELS.items():
        xs = [p[0] for part in parts for ring in part for p in ring]
        ys = [p[1] for part in parts for ring in part for p in ring]
        boxes.append((k, min(xs) - 1.0, min(ys) - 1.0, max(xs) + 1.0, max(ys) + 1.0))
        for pi, part in enumerate(parts):
            for ri, ring in enumerate(part):
                for ei, (a, b) in enumerate(zip(ring[:-1], ring[1:])):
                    edges.append((k, pi, ri, ei, float(a[0]), float(a[1]), float(b[0]), float(b[1])))
    for k, path in LINES.items():
        for ei, (a, b) in enumerate(zip(path[:-1], path[1:])):
            segs.append((k, 0, ei, float(a[0]), float(a[1]), float(b[0]), float(b[1])))
    e = spark.createDataFrame(edges, "parcel_key long, part_no int, ring_no int, edge_no int, ax double, ay double, bx double, by double")
    b = spark.createDataFrame(boxes, "parcel_key long, min_x double, min_y double, max_x double, max_y double")
    s = spark.createDataFrame(segs, "line_key long, part_no int, edge_no int, ax double, ay double, bx double, by double")
    return e, b, s


def _as_dict(rows):
    out = {}
    for r in rows:
        out.setdefault(r["parcel_key"], {})[r["line_key"]] = r["distance_m"]
    return out


def test_nearest_join_hand_cases(spark):
    e, b, s = _frames(spark)
    got = _as_dict(nearest_join(spark, e, b, s, cell_size=200.0).collect())
    assert set(got) == set(EXPECTED_NEAREST)
    for k, lines in EXPECTED_NEAREST.items():
        assert set(got[k]) == set(lines), k
        for lk, d in lines.items():
            assert got[k][lk] == pytest.approx(d, abs=1e-6), (k, lk)


@pytest.mark.parametrize("cell", [50.0, 700.0, 5000.0])
def test_nearest_within_mile_any_cell(spark, cell):
    e, b, s = _frames(spark)
    got = _as_dict(nearest_within(e, b, s, MILE_M, cell_size=cell).collect())
    want = {k: v for k, v in EXPECTED_NEAREST.items() if min(v.values()) <= MILE_M}
    assert {k: set(v) for k, v in got.items()} == {k: set(v) for k, v in want.items()}


@pytest.mark.parametrize("search", [lambda _, *polygons_and_lines: nearest_within(*polygons_and_lines, MILE_M), nearest_join])
def test_dense_lines_add_few_pairs(spark, monkeypatch, search):
    # A line every 20 m for over a mile on both sides of one parcel.
    lines = [(i, 0, 0, 20.0 * i, -1000.0, 20.0 * i, 1000.0) for i in range(-80, 120)]
    segs = spark.createDataFrame(lines, "line_key long, part_no int, edge_no int, ax double, ay double, bx double, by double")
    ring = _box(410.0, 410.0, 510.0, 510.0)
    edges = spark.createDataFrame([(1, 0, 0, i, *a, *b) for i, (a, b) in enumerate(zip(ring[:-1], ring[1:]))],
                                  "parcel_key long, part_no int, ring_no int, edge_no int, ax double, ay double, bx double, by double")
    boxes = spark.createDataFrame([(1, 410.0, 410.0, 510.0, 510.0)], "parcel_key long, min_x double, min_y double, max_x double, max_y double")
    pairs, measure = [], operators.measured
    monkeypatch.setattr(operators, "measured", lambda met, *args, **kwargs: pairs.append(met.count()) or measure(met, *args, **kwargs))
    got = _as_dict(search(spark, edges, boxes, segs).collect())
    assert got == {1: {i: 0.0 for i in range(21, 26)}}
    assert sum(pairs) < 50


def test_distance_bounds_follow_the_shape_of_a_long_parcel(spark):
    # A parcel 10 m wide and 1000 m long, with lines beside it, across its corner and through it.
    box = {"min_x": 0.0, "min_y": 0.0, "max_x": 10.0, "max_y": 1000.0}
    lines = {"beside": (110.0, 0.0, 110.0, 900.0, 100.0), "beyond": (13.0, 1004.0, 50.0, 1004.0, 5.0),
             "slanted": (10.0, 1100.0, 1010.0, 100.0, 100 / math.sqrt(2)), "through": (-50.0, 500.0, 50.0, 500.0, 0.0), "a point": (40.0, 500.0, 40.0, 500.0, 30.0)}
    rows = spark.createDataFrame([(n, *box.values(), *v) for n, v in lines.items()],
                                 "name string, min_x double, min_y double, max_x double, max_y double, sax double, say double, sbx double, sby double, exact double")
    least, most = operators._distance_bounds()
    for r in rows.select("name", "exact", least.alias("least"), most.alias("most")).collect():
        assert r["exact"] <= r["most"], r["name"]
        assert r["least"] <= r["exact"] + 1e-9, r["name"]
        assert r["least"] == pytest.approx(r["exact"]), r["name"]


def test_outermost_vertices_shorten_the_search(spark):
    wkt = "POLYGON ((-81.00 36.000, -81.00 36.010, -80.999 36.010, -80.999 36.000, -81.00 36.000))"
    shape = with_geometry(spark.createDataFrame([(1, wkt)], "parcel_key long, wkt string"), "wkt", 4326, "polygon")
    boxes = operators.polygon_boxes(shape, "parcel_key", "geom")
    box = boxes.first()
    # A line that starts 5 m from the upper right corner of a parcel over a kilometre long.
    x, y = box["max_x"] + 5.0, box["max_y"]
    lines = spark.createDataFrame([(1, 0, 0, x, y, x + 500.0, y)], "line_key long, part_no int, edge_no int, ax double, ay double, bx double, by double")
    cells = operators.segment_columns(operators.segment_cells(lines, 2000.0, 0.0), "line_key")
    (reach,) = [r["reach"] for r in operators._with_reach(boxes, cells, 2000.0, "parcel_key", MILE_M).collect()]
    assert 5.0 <= reach < 40.0


# ---- brute force over the landed tables -------------------------------------------

_NUM = r"[-+]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][-+]?\d+)?"


def _rings(text):
    """Rings of a WKT polygon or multipolygon via plain Python parsing."""
    body = re.sub(r"^\s*[A-Za-z]+\s*", "", text)
    out = []
    for ring in re.findall(r"\(([^()]*)\)", body):
        pts = [tuple(float(v) for v in p.split()) for p in ring.split(",")]
        out.append(np.array(pts))
    return out


def _utm(lon, lat, middle=-81.0):
    a, f = 6378137.0, 1 / 298.257222101
    n = f / (2 - f)
    e = math.sqrt(f * (2 - f))
    big_a = a / (1 + n) * (1 + n * n / 4 + n**4 / 64)
    alpha = [n / 2 - 2 * n**2 / 3 + 5 * n**3 / 16 + 41 * n**4 / 180,
             13 * n**2 / 48 - 3 * n**3 / 5 + 557 * n**4 / 1440,
             61 * n**3 / 240 - 103 * n**4 / 140, 49561 * n**4 / 161280]
    lam = np.radians(lon - middle)
    phi = np.radians(lat)
    t = np.sinh(np.arctanh(np.sin(phi)) - e * np.arctanh(e * np.sin(phi)))
    xp = np.arctan2(t, np.cos(lam))
    ep = np.arctanh(np.sin(lam) / np.sqrt(1 + t * t))
    xi, eta = xp.copy(), ep.copy()
    for j, al in enumerate(alpha, 1):
        xi += al * np.sin(2 * j * xp) * np.cosh(2 * j * ep)
        eta += al * np.cos(2 * j * xp) * np.sinh(2 * j * ep)
    return 500000 + 0.9996 * big_a * eta, 0.9996 * big_a * xi


def _seg_dist(p, a, b):
    d = b - a
    l2 = (d * d).sum(-1)
    t = np.clip(np.where(l2 > 0, ((p - a) * d).sum(-1) / np.where(l2 > 0, l2, 1), 0), 0, 1)
    return np.hypot(*(p - (a + t[..., None] * d)).T)


def _brute(data_dir, middle=-81.0):
    parcels = pd.read_parquet(f"{data_dir}/parcels.parquet")
    lines = pd.read_parquet(f"{data_dir}/tx_lines.parquet")
    lines = lines[lines.srid == 4326]
    segs = []
    for lk, text in zip(lines.line_key, lines.geom_wkt):
        if not re.match(r"^\s*(multi)?linestring\s*\(", text, re.I):
            continue
        for path in re.findall(r"\(([^()]*)\)", text):
            pts = np.array([[float(v) for v in p.split()] for p in path.split(",")])
            x, y = _utm(pts[:, 0], pts[:, 1], middle)
            for i in range(len(x) - 1):
                segs.append((lk, x[i], y[i], x[i + 1], y[i + 1]))
    sg = np.array([s[1:] for s in segs])
    keys = np.array([s[0] for s in segs])
    a, b = sg[:, :2], sg[:, 2:]
    result = {}
    for pk, text in zip(parcels.parcel_key, parcels.geom_as_wkt):
        if text is None or not re.match(r"^\s*(multi)?polygon\s*\(", text, re.I) or "nan" in text.lower():
            continue
        try:
            rings = _rings(text)
        except ValueError:
            continue
        if not rings or any(len(r) < 4 or not np.array_equal(r[0], r[-1]) for r in rings):
            continue
        best = np.full(len(keys), np.inf)
        proj = []
        for r in rings:
            x, y = _utm(r[:, 0], r[:, 1], middle)
            proj.append(np.stack([x, y], 1))
        # Line vertices inside the polygon (even-odd over all rings) are at distance 0.
        inside = np.zeros(len(keys), dtype=int)
        for pts in proj:
            p0, p1 = pts[:-1], pts[1:]
            for i in range(len(p0)):
                (x0, y0), (x1, y1) = p0[i], p1[i]
                st = (y0 > a[:, 1]) != (y1 > a[:, 1])
                with np.errstate(divide="ignore", invalid="ignore"):
                    xa = x0 + (a[:, 1] - y0) * (x1 - x0) / (y1 - y0)
                inside += (st & (a[:, 0] < xa)).astype(int)
                # Proper crossings of an edge with a segment.
                def orient(px, py, qx, qy, rx, ry):
                    return np.sign((qx - px) * (ry - py) - (qy - py) * (rx - px))
                o1 = orient(x0, y0, x1, y1, a[:, 0], a[:, 1])
                o2 = orient(x0, y0, x1, y1, b[:, 0], b[:, 1])
                o3 = orient(a[:, 0], a[:, 1], b[:, 0], b[:, 1], x0, y0)
                o4 = orient(a[:, 0], a[:, 1], b[:, 0], b[:, 1], x1, y1)
                crosses = (o1 * o2 < 0) & (o3 * o4 < 0)
                best = np.where(crosses, 0.0, best)
        best = np.where(inside % 2 == 1, 0.0, best)
        for r in rings:
            x, y = _utm(r[:, 0], r[:, 1], middle)
            pts = np.stack([x, y], 1)
            for i in range(len(pts) - 1):
                # Edge endpoints against every line segment and the reverse.
                best = np.minimum(best, _seg_dist(pts[i][None], a, b))
                best = np.minimum(best, np.minimum(_seg_dist(a, pts[i][None], pts[i + 1][None]),
                                                   _seg_dist(b, pts[i][None], pts[i + 1][None])))
        per_line = pd.Series(best).groupby(keys).min()
        result[pk] = per_line
    return result


def test_transmission_proximity_matches_brute_force(spark, sf001):
    got = transmission_proximity(spark, sf001).collect()
    brute = _brute(sf001)
    want = {}
    for pk, per_line in brute.items():
        m = per_line.min()
        if m * 0.000621371 <= 1:
            for lk, d in per_line.items():
                if d <= m + 1e-6:
                    want[(pk, lk)] = d * 0.000621371
    got_d = {(r.parcel_key, r.line_key): r.distance_to_transmission_line_miles for r in got}
    assert set(got_d) == set(want)
    for k, v in want.items():
        assert got_d[k] == pytest.approx(v, abs=1e-6)


def test_nearest_line_all_every_parcel(spark, sf001):
    rows = nearest_line_all(spark, sf001).collect()
    parcels = spark.read.parquet(f"{sf001}/parcels.parquet").count()
    assert len({r.parcel_key for r in rows}) == parcels
    brute = _brute(sf001)
    for r in rows:
        if r.parcel_key in brute:
            assert r.distance_m == pytest.approx(brute[r.parcel_key].min(), abs=1e-4)
        else:
            assert r.line_key is None


def test_gains_from_proposed_lines_in_every_zone(spark, sf001):
    from terrascreen.plans.parcels import parcel_upsert
    from terrascreen.plans.zones import line_gains

    parcels = parcel_upsert(spark, sf001)
    current = {r.parcel_key: r.geom_as_wkt for r in parcels.collect()}
    # Every third line is proposed in this test, so that there are some in all zones.
    lines = spark.read.parquet(f"{sf001}/tx_lines.parquet").withColumn(
        "status", F.when(F.col("line_key") % 3 == 0, " proposed ").when(F.col("line_key") % 3 == 1, "IN SERVICE"))
    proposed = {r.line_key for r in lines.collect() if r.line_key % 3 == 0}
    want, zones = {}, set()
    for zone in (16, 17, 18):
        for key, per_line in _brute(sf001, 6 * zone - 183).items():
            lon = [p[0] for ring in _rings(current[key]) for p in ring] if key in current else []
            if not lon or int(((min(lon) + max(lon)) / 2 + 180) // 6) + 1 != zone:
                continue
            miles = per_line * 0.000621371
            new, old = miles[miles.index.isin(proposed)].min(), miles[~miles.index.isin(proposed)].min()
            if new <= 400 and not new >= old:
                want[key] = (new, old, old > 400)
                zones.add(zone)
    got = {r.parcel_key: r for r in line_gains(spark, parcels, lines, 400.0).collect()}
    assert set(got) == set(want) and len(zones) > 1
    for key, (new, old, newly) in want.items():
        assert (got[key].proposed_miles, got[key].existing_miles) == (pytest.approx(new, abs=1e-6), pytest.approx(old, abs=1e-6))
        assert got[key].newly_near == newly
