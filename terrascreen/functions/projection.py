"""Transverse Mercator (UTM) on GRS 80 as built-in Column arithmetic.

The forward and inverse maps use the fourth-order Kruger series in the form
given by Karney, "Transverse Mercator with an accuracy of a few nanometers"
(J. Geodesy, 2011). WGS 84 and NAD83 are treated as one datum, so EPSG:4326
coordinates go straight to NAD83 / UTM (EPSG:269xx).

The functions take and return plain Columns, so they work on flat columns
(inside whole-stage code generation, with common terms shared) and inside
higher-order lambdas alike.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# GRS 80 ellipsoid and the UTM constants.
A_AXIS = 6378137.0
INV_FLATTENING = 298.257222101
SCALE = 0.9996
FALSE_EASTING = 500000.0
FALSE_NORTHING_SOUTH = 10000000.0

_F = 1.0 / INV_FLATTENING
_N = _F / (2.0 - _F)
_E = math.sqrt(_F * (2.0 - _F))
_RECT = A_AXIS / (1.0 + _N) * (1.0 + _N**2 / 4.0 + _N**4 / 64.0)
# Kruger series coefficients (forward alpha, inverse beta, latitude delta).
_ALPHA = (
    _N / 2 - 2 * _N**2 / 3 + 5 * _N**3 / 16 + 41 * _N**4 / 180,
    13 * _N**2 / 48 - 3 * _N**3 / 5 + 557 * _N**4 / 1440,
    61 * _N**3 / 240 - 103 * _N**4 / 140,
    49561 * _N**4 / 161280,
)
_BETA = (
    _N / 2 - 2 * _N**2 / 3 + 37 * _N**3 / 96 - _N**4 / 360,
    _N**2 / 48 + _N**3 / 15 - 437 * _N**4 / 1440,
    17 * _N**3 / 480 - 37 * _N**4 / 840,
    4397 * _N**4 / 161280,
)
_DELTA = (
    2 * _N - 2 * _N**2 / 3 - 2 * _N**3 + 116 * _N**4 / 45,
    7 * _N**2 / 3 - 8 * _N**3 / 5 - 227 * _N**4 / 45,
    56 * _N**3 / 15 - 136 * _N**4 / 35,
    4279 * _N**4 / 630,
)


def utm_zone_of(srid: int) -> tuple[int, bool]:
    """Zone number and southern flag of a NAD83 (269xx) or WGS 84 (326xx/327xx) UTM code."""
    if 26901 <= srid <= 26923:
        return srid - 26900, False
    if 32601 <= srid <= 32660:
        return srid - 32600, False
    if 32701 <= srid <= 32760:
        return srid - 32700, True
    raise ValueError(f"EPSG:{srid} is not a supported UTM coordinate system")


def central_meridian(zone: int) -> float:
    return 6.0 * zone - 183.0


def _forward_stage1(lon: Column, lat: Column, srid: int) -> tuple[Column, Column]:
    """Longitude from the central meridian and the conformal-latitude term t."""
    zone, _ = utm_zone_of(srid)
    lam = F.radians(lon - F.lit(central_meridian(zone)))
    sin_phi = F.sin(F.radians(lat))
    t = F.sinh(F.atanh(sin_phi) - F.lit(_E) * F.atanh(F.lit(_E) * sin_phi))
    return lam, t


def _forward_stage2(lam: Column, t: Column) -> tuple[Column, Column]:
    """Gauss-Schreiber coordinates xi', eta'."""
    return F.atan2(t, F.cos(lam)), F.atanh(F.sin(lam) / F.sqrt(F.lit(1.0) + t * t))


def _forward_stage3(xi_p: Column, eta_p: Column, srid: int) -> tuple[Column, Column]:
    """Kruger series to easting and northing."""
    _, south = utm_zone_of(srid)
    xi = xi_p
    eta = eta_p
    for j, a in enumerate(_ALPHA, start=1):
        xi = xi + F.lit(a) * F.sin(F.lit(2.0 * j) * xi_p) * F.cosh(F.lit(2.0 * j) * eta_p)
        eta = eta + F.lit(a) * F.cos(F.lit(2.0 * j) * xi_p) * F.sinh(F.lit(2.0 * j) * eta_p)
    k = SCALE * _RECT
    easting = F.lit(FALSE_EASTING) + F.lit(k) * eta
    northing = F.lit(k) * xi
    if south:
        northing = northing + F.lit(FALSE_NORTHING_SOUTH)
    return easting, northing


def lonlat_to_utm(lon: Column, lat: Column, srid: int = 26917) -> tuple[Column, Column]:
    """Degrees to (easting, northing) metres in the UTM zone of ``srid``, as one expression.

    Prefer :func:`with_utm` on DataFrames: it computes the shared terms once
    in their own columns instead of repeating them in one large tree.
    """
    lam, t = _forward_stage1(lon, lat, srid)
    xi_p, eta_p = _forward_stage2(lam, t)
    return _forward_stage3(xi_p, eta_p, srid)


def with_utm(df, points, srid: int = 26917):
    """Project coordinate columns in three staged projections.

    ``points`` is a list of ``(lon_col, lat_col, x_out, y_out)`` names. Each
    stage keeps its terms as columns, so the optimizer never copies a large
    expression into every place that reads the result.
    """
    tmp = []
    stage = {}
    for i, (lon, lat, _, _) in enumerate(points):
        lam, t = _forward_stage1(F.col(lon), F.col(lat), srid)
        stage[f"_utm_l{i}"], stage[f"_utm_t{i}"] = lam, t
    df = df.withColumns(stage)
    tmp += list(stage)
    stage = {}
    for i in range(len(points)):
        xp, ep = _forward_stage2(F.col(f"_utm_l{i}"), F.col(f"_utm_t{i}"))
        stage[f"_utm_xp{i}"], stage[f"_utm_ep{i}"] = xp, ep
    df = df.withColumns(stage)
    tmp += list(stage)
    stage = {}
    for i, (_, _, xo, yo) in enumerate(points):
        stage[xo], stage[yo] = _forward_stage3(F.col(f"_utm_xp{i}"), F.col(f"_utm_ep{i}"), srid)
    return df.withColumns(stage).drop(*tmp)


def utm_to_lonlat(easting: Column, northing: Column, srid: int = 26917) -> tuple[Column, Column]:
    """(easting, northing) metres in the UTM zone of ``srid`` back to degrees."""
    zone, south = utm_zone_of(srid)
    k = SCALE * _RECT
    n0 = F.lit(FALSE_NORTHING_SOUTH) if south else F.lit(0.0)
    xi = (northing - n0) / F.lit(k)
    eta = (easting - F.lit(FALSE_EASTING)) / F.lit(k)
    xi_p = xi
    eta_p = eta
    for j, b in enumerate(_BETA, start=1):
        xi_p = xi_p - F.lit(b) * F.sin(F.lit(2.0 * j) * xi) * F.cosh(F.lit(2.0 * j) * eta)
        eta_p = eta_p - F.lit(b) * F.cos(F.lit(2.0 * j) * xi) * F.sinh(F.lit(2.0 * j) * eta)
    chi = F.asin(F.sin(xi_p) / F.cosh(eta_p))
    phi = chi
    for j, d in enumerate(_DELTA, start=1):
        phi = phi + F.lit(d) * F.sin(F.lit(2.0 * j) * chi)
    lam = F.atan2(F.sinh(eta_p), F.cos(xi_p))
    return F.degrees(lam) + F.lit(central_meridian(zone)), F.degrees(phi)


def project_vertices(vertices: Column, srid: int = 26917) -> Column:
    """Project an array of (x, y) degree structs, staged through three transforms."""
    s1 = F.transform(vertices, lambda v: F.struct(*[c.alias(n) for c, n in zip(_forward_stage1(v["x"], v["y"], srid), ("l", "t"))]))
    s2 = F.transform(s1, lambda v: F.struct(*[c.alias(n) for c, n in zip(_forward_stage2(v["l"], v["t"]), ("xp", "ep"))]))
    return F.transform(s2, lambda v: F.struct(*[c.alias(n) for c, n in zip(_forward_stage3(v["xp"], v["ep"], srid), ("x", "y"))]))


def project_parts(parts: Column, srid: int = 26917) -> Column:
    """Project every vertex of nested geometry parts from degrees to UTM metres."""
    return F.transform(parts, lambda p: F.transform(p, lambda r: project_vertices(r, srid)))


def reproject_layer(geom: Column, srid: int = 26917) -> Column:
    """A degree geometry (srid 4326) moved to the UTM ``srid``; a geometry
    already in ``srid`` is kept as it is, any other CRS gives null."""
    projected = F.struct(
        geom["kind"].alias("kind"), F.lit(srid).alias("srid"), project_parts(geom["parts"], srid).alias("parts")
    )
    return F.when(geom["srid"] == srid, geom).when(geom["srid"] == 4326, projected)
