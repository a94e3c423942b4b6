"""Exact planar geometry on decimal degrees.

Positions stay ``decimal(16,12)`` from the device text onward, so a bound such
as 37.000001 becomes exactly 37000001 micro-degrees and a point on a polygon
edge gives a cross product of exactly zero.  Polygons are rings of vertices;
containment is decided with higher-order functions over the ring's edge array,
entirely inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wifiprint.functions.numbers import decimal_of

DEGREE = T.DecimalType(16, 12)
MICRO = 1_000_000


def point_of(lon_text: Column | str, lat_text: Column | str) -> Column:
    """``struct<lon, lat>`` of decimal(16,12) read from text; a part is NULL when
    its text is not a plain number."""
    return F.struct(
        decimal_of(lon_text, 16, 12).alias("lon"),
        decimal_of(lat_text, 16, 12).alias("lat"),
    )


def micro_degrees(degrees: Column) -> Column:
    """Exact decimal degrees times 10^6 (still a decimal, never rounded)."""
    return degrees * F.lit(MICRO)


def floor_div(value: Column, divisor: int) -> Column:
    """Integer floor division that is also right for negative values."""
    return F.floor(value / F.lit(divisor)).cast("long")


def ring_edges(ring: Column) -> Column:
    """The closed edge list of a ring of ``struct<lon, lat>`` doubles.

    A ring is closed whether or not its last vertex repeats the first; vertices
    are converted to decimal(16,12) so that edge tests are exact.
    """
    verts = F.transform(
        ring,
        lambda v: F.struct(
            v["lon"].cast(DEGREE).alias("x"), v["lat"].cast(DEGREE).alias("y")
        ),
    )
    n = F.size(verts)
    closed = F.when(
        (n > 1) & (F.element_at(verts, 1) == F.element_at(verts, -1)),
        F.slice(verts, 1, n - 1),
    ).otherwise(verts)
    following = F.concat(F.slice(closed, 2, F.greatest(n, F.lit(1))), F.slice(closed, 1, 1))
    return F.zip_with(
        closed, following,
        lambda v, w: F.struct(v["x"].alias("x1"), v["y"].alias("y1"), w["x"].alias("x2"), w["y"].alias("y2")),
    )


def _cross(e: Column, px: Column, py: Column) -> Column:
    # z of (edge vector) x (point - edge start); zero when the point is on the line.
    return (e["x2"] - e["x1"]) * (py - e["y1"]) - (px - e["x1"]) * (e["y2"] - e["y1"])


def _left_of(e: Column, px: Column, py: Column) -> Column:
    """Whether the point lies left of the edge's line. A point on the line counts as moved up by a hair, and right by
    much less than that, so that every point has a side."""
    z = _cross(e, px, py)
    return F.when(z != 0, z > 0).when(e["x1"] != e["x2"], e["x2"] > e["x1"]).otherwise(e["y2"] < e["y1"])


def corner_inside(edges: Column, px: Column, py: Column) -> Column:
    """Whether the point, moved by a hair as in :func:`_left_of`, lies in the ring. Only edges that reach the point's
    latitude matter."""
    return F.aggregate(
        edges, F.lit(False),
        lambda inside, e: inside != (((e["y1"] > py) != (e["y2"] > py)) & (_left_of(e, px, py) == (e["y2"] > e["y1"]))),
    )


def touches_box(e: Column, x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """Whether the edge has a point in common with the closed rectangle."""
    sides = [_cross(e, x, y) for x in (x1, x2) for y in (y1, y2)]
    return (
        (F.least(e["x1"], e["x2"]) <= x2) & (F.greatest(e["x1"], e["x2"]) >= x1)
        & (F.least(e["y1"], e["y2"]) <= y2) & (F.greatest(e["y1"], e["y2"]) >= y1)
        & (F.least(*sides) <= 0) & (F.greatest(*sides) >= 0)
    )


def strictly_inside(edges: Column, corner: Column, px: Column, py: Column) -> Column:
    """True when (px, py) lies in the ring's interior; points on an edge or a vertex are outside.

    ``corner`` (``x``, ``y``, ``inside``) is a point whose side is known. The way from there, first north or south and
    then east or west, changes sides at each edge it crosses, so edges that do not touch the rectangle between the two
    points may be missing. Exact without division, also for concave rings."""
    cx, cy = corner["x"], corner["y"]
    on_edge = F.exists(
        edges,
        lambda e: (_cross(e, px, py) == 0)
        & px.between(F.least(e["x1"], e["x2"]), F.greatest(e["x1"], e["x2"]))
        & py.between(F.least(e["y1"], e["y2"]), F.greatest(e["y1"], e["y2"])),
    )

    def crossed(e: Column) -> Column:
        turn = _left_of(e, cx, py)
        upright = ((e["x1"] > cx) != (e["x2"] > cx)) & (_left_of(e, cx, cy) != turn)
        level = ((e["y1"] > py) != (e["y2"] > py)) & (turn != _left_of(e, px, py))
        return upright != level

    return ~on_edge & F.aggregate(edges, corner["inside"], lambda inside, e: inside != crossed(e))


def ring_bounds(ring: Column) -> dict[str, Column]:
    """Bounding box of a ring in decimal degrees."""
    lons = F.transform(ring, lambda v: v["lon"].cast(DEGREE))
    lats = F.transform(ring, lambda v: v["lat"].cast(DEGREE))
    return {
        "lon_lo": F.array_min(lons),
        "lon_hi": F.array_max(lons),
        "lat_lo": F.array_min(lats),
        "lat_hi": F.array_max(lats),
    }
