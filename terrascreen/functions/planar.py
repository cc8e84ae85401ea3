"""Planar segment geometry on flat double columns.

These expressions measure exact distances between straight segments and test
ray crossings for point-in-polygon. They avoid division by zero (which raises
under ANSI mode) and, when the closest point is an endpoint, use the endpoint
itself so that lines sharing a vertex tie exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def point_segment_distance(px: Column, py: Column, ax: Column, ay: Column, bx: Column, by: Column) -> Column:
    dx = bx - ax
    dy = by - ay
    len2 = dx * dx + dy * dy
    dot = (px - ax) * dx + (py - ay) * dy
    t = F.try_divide(dot, len2)
    to_a = F.hypot(px - ax, py - ay)
    to_b = F.hypot(px - bx, py - by)
    inner = F.hypot(px - (ax + t * dx), py - (ay + t * dy))
    return F.when((len2 == 0) | (dot <= 0), to_a).when(dot >= len2, to_b).otherwise(inner)


def _orient(ax: Column, ay: Column, bx: Column, by: Column, cx: Column, cy: Column) -> Column:
    return (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)


def segments_cross(ax, ay, bx, by, cx, cy, dx, dy) -> Column:
    """True when segment ab and segment cd share a point (not all collinear)."""
    o1 = F.signum(_orient(ax, ay, bx, by, cx, cy))
    o2 = F.signum(_orient(ax, ay, bx, by, dx, dy))
    o3 = F.signum(_orient(cx, cy, dx, dy, ax, ay))
    o4 = F.signum(_orient(cx, cy, dx, dy, bx, by))
    collinear = (o1 == 0) & (o2 == 0)
    return ~collinear & (o1 * o2 <= 0) & (o3 * o4 <= 0)


def segment_distance(ax, ay, bx, by, cx, cy, dx, dy) -> Column:
    """Minimum distance between segment ab and segment cd; 0 when they touch."""
    d = F.least(
        point_segment_distance(ax, ay, cx, cy, dx, dy),
        point_segment_distance(bx, by, cx, cy, dx, dy),
        point_segment_distance(cx, cy, ax, ay, bx, by),
        point_segment_distance(dx, dy, ax, ay, bx, by),
    )
    return F.when(segments_cross(ax, ay, bx, by, cx, cy, dx, dy), F.lit(0.0)).otherwise(d)


def ray_crosses(px: Column, py: Column, ax: Column, ay: Column, bx: Column, by: Column) -> Column:
    """1 if the ray from p towards +x crosses edge ab (half-open in y), else 0.

    Summed over every ring edge of a polygon, an odd total means p is inside;
    holes count as rings, so a point in a hole is outside.
    """
    straddles = (ay > py) != (by > py)
    x_at = ax + F.try_divide((py - ay) * (bx - ax), by - ay)
    return F.when(straddles & (px < x_at), F.lit(1)).otherwise(F.lit(0))
