"""Stage 2: assign scans to rectangular and polygonal areas.

Spark plans a pure range condition (``lat BETWEEN lo AND hi``) as a nested
loop join.  Instead every area is expanded to the grid cells its bounding box
touches and scans are equi-joined to areas on their single grid cell; the exact
test (inclusive box bounds, strict polygon interior) then runs only on the
candidate pairs.  A point lies in exactly one cell, so no pair is produced
twice.

The area side is a dimension table (hundreds to thousands of areas).  Spark
broadcasts it while its size in bytes is below the session's threshold; beyond
that the join is a sort-merge join, where adaptive execution splits a hot
cell's partition.
Boxes and polygons share one cell table, so scans are read and joined once.
Each cell carries only those edges of a polygon that touch it, and whether its
south-west corner lies inside: a long border is not copied to every cell, and
cells wholly inside carry no edge at all.

An area too large for the fine grid, often one with a mistyped bound, is entered in a grid of whole degrees or, if
that is too fine as well, in a single cell for all positions. Scans are looked up in those grids that hold an area.
"""

from __future__ import annotations

from decimal import Decimal
from typing import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wifiprint.functions.geo import (
    DEGREE, MICRO, corner_inside, micro_degrees, ring_bounds, ring_edges, strictly_inside, touches_box,
)
from wifiprint.functions.numbers import trimmed_integer_of
from wifiprint.schema import AREA_SCAN_FIELDS

BOX_BOUNDS = ["latitude_wifi_1", "latitude_wifi_2", "longitude_wifi_1", "longitude_wifi_2"]


def region_table(boxes: DataFrame) -> DataFrame:
    """Type the rectangle list by column name: integer micro-degree bounds
    (surrounding blanks ignored, unreadable -> NULL); ``area_id`` and ``use_yn``
    are passed through untouched."""
    return boxes.select(
        "area_id",
        *[trimmed_integer_of(c).alias(c) for c in BOX_BOUNDS],
        "use_yn",
    )


def read_region_csv(spark: SparkSession, path: str) -> DataFrame:
    """The typed rectangle list of CSV files with a header; columns are found by name."""
    return region_table(spark.read.csv(path, header=True))


def region_origin(regions: DataFrame) -> DataFrame:
    """South-west corner in degrees of every active (``use_yn == 'Y'``) rectangle."""
    typed = regions if dict(regions.dtypes)["latitude_wifi_1"] == "bigint" else region_table(regions)
    return typed.where(F.col("use_yn") == "Y").select(
        "area_id",
        (F.col("latitude_wifi_1") / F.lit(MICRO)).cast("double").alias("min_latitude"),
        (F.col("longitude_wifi_1") / F.lit(MICRO)).cast("double").alias("min_longitude"),
    )


def _int_cell(micro: Column, cell: int) -> Column:
    # floor(micro / cell) for integers of either sign, without floating point.
    return ((micro - F.pmod(micro, F.lit(cell))) / F.lit(cell)).cast("long")


def _degree_cell(degrees: Column, cell: int) -> Column:
    # floor(degrees * 10^6 / cell), exact because cell divides 10^6.
    return F.floor(degrees * F.lit(MICRO // cell)).cast("long")


def _check_cell(cell: int) -> None:
    if cell <= 0 or MICRO % cell:
        raise ValueError(f"area join cell must divide {MICRO} micro-degrees, got {cell}")


# No position lies beyond these micro-degrees, since positions are decimals with four digits before the point.
_FARTHEST = 10_000 * MICRO
#: Cells of one grid that an area may take up.
_MOST_CELLS = 1024


_BOUNDS = ("lat_lo", "lat_hi", "lon_lo", "lon_hi")


def _span(axis: str, side: int) -> tuple[Column, Column]:
    return _int_cell(F.col(f"{axis}_lo"), side), _int_cell(F.col(f"{axis}_hi"), side)


def _with_grid(areas: DataFrame, cell: int) -> DataFrame:
    """``areas`` with the side of the cells that each is entered in, from its outer bounds ``lat_lo`` to ``lon_hi`` in
    micro-degrees; 0 stands for the one cell that holds everything."""
    bounds = {c: F.greatest(F.least(c, F.lit(_FARTHEST)), F.lit(-_FARTHEST)) for c in _BOUNDS}

    def count(side: int) -> Column:
        (a, b), (c, d) = _span("lat", side), _span("lon", side)
        return (b - a + 1) * (d - c + 1)

    grid = F.when(count(cell) <= _MOST_CELLS, cell).when(count(MICRO) <= _MOST_CELLS, MICRO).otherwise(0)
    return areas.withColumns(bounds).where("lat_lo <= lat_hi and lon_lo <= lon_hi").withColumn("grid", grid)


def _edge_of_cell(axis: str, step: int = 0) -> Column:
    """The lower side of a cell in degrees, or with ``step`` 1 the upper side."""
    micro = (F.col(f"cell_{axis}") + step) * F.col("grid")
    return F.when(F.col("grid") == 0, F.lit(-9999 * (1 - 2 * step))).otherwise(micro.cast("decimal(16,0)") * F.lit(Decimal("0.000001"))).cast(DEGREE)


def _with_cells(sized: DataFrame, cell: int) -> DataFrame:
    """One row per grid cell of each area, with the part of its border that touches the cell."""
    zero = F.lit(0).cast("long")

    def cells(axis: str) -> Column:
        fine, coarse = (F.sequence(*_span(axis, side)) for side in (cell, MICRO))
        return F.explode(F.when(F.col("grid") == cell, fine).when(F.col("grid") == MICRO, coarse).otherwise(F.array(zero)))

    # First a row of cells, then its cells, so that each cell looks at the edges of its row only.
    whole = F.col("grid") == 0
    south, north, west, east = (_edge_of_cell(axis, step) for axis in ("lat", "lon") for step in (0, 1))
    rows = sized.withColumn("cell_lat", cells("lat")).withColumn("edges", F.filter(
        "edges", lambda e: whole | (F.least(e["y1"], e["y2"]) <= north) & (F.greatest(e["y1"], e["y2"]) >= south)
    ))
    corner = F.struct(west.alias("x"), south.alias("y"), corner_inside(F.col("edges"), west, south).alias("inside"))
    clipped = rows.withColumn("cell_lon", cells("lon")).withColumns({
        "corner": corner, "edges": F.filter("edges", lambda e: whole | touches_box(e, west, south, east, north)),
    })
    return clipped.where("kind = 'box' or corner.inside or size(edges) > 0").drop(*_BOUNDS)


_EDGES = T.ArrayType(T.StructType([T.StructField(n, DEGREE) for n in ("x1", "y1", "x2", "y2")]))


def _area_table(boxes: DataFrame | None, polygons: DataFrame | None) -> DataFrame:
    """Rectangles and polygons in one table, with their outer bounds.

    ``boxes`` has the rectangle columns (text or typed); ``polygons`` has
    ``area_id`` and ``ring``.  A box whose lower bound exceeds its upper bound
    covers no cell and so matches nothing.
    """
    parts = []
    if boxes is not None:
        typed = boxes if dict(boxes.dtypes).get("latitude_wifi_1") == "bigint" else region_table(boxes)
        lat_lo, lat_hi = F.col("latitude_wifi_1"), F.col("latitude_wifi_2")
        lon_lo, lon_hi = F.col("longitude_wifi_1"), F.col("longitude_wifi_2")
        parts.append(typed.select(
            F.col("area_id"),
            F.lit("box").alias("kind"),
            lat_lo.alias("box_lat_lo"), lat_hi.alias("box_lat_hi"),
            lon_lo.alias("box_lon_lo"), lon_hi.alias("box_lon_hi"),
            F.lit(None).cast(_EDGES).alias("edges"),
            lat_lo.alias("lat_lo"), lat_hi.alias("lat_hi"), lon_lo.alias("lon_lo"), lon_hi.alias("lon_hi"),
        ))
    if polygons is not None:
        b = ring_bounds(F.col("ring"))
        null_long = F.lit(None).cast("long")
        parts.append(polygons.select(
            F.col("area_id"),
            F.lit("polygon").alias("kind"),
            null_long.alias("box_lat_lo"), null_long.alias("box_lat_hi"),
            null_long.alias("box_lon_lo"), null_long.alias("box_lon_hi"),
            ring_edges(F.col("ring")).alias("edges"),
            *(F.floor(micro_degrees(b[c])).cast("long").alias(c) for c in _BOUNDS),
        ))
    if not parts:
        raise ValueError("need boxes, polygons or both")
    table = parts[0]
    for p in parts[1:]:
        table = table.unionByName(p)
    return table


def _in_types(types: Iterable[str] | None) -> Column:
    if types is None:
        return F.lit(True)
    return F.col("s.collecttype").isin(list(types))


def assign_areas(
    scans: DataFrame,
    boxes: DataFrame | None,
    polygons: DataFrame | None,
    box_types: Iterable[str] | None = None,
    polygon_types: Iterable[str] | None = None,
    cell: int = 10_000,
    columns: list[str] | None = None,
) -> DataFrame:
    """Rows of ``scans`` (which carry ``gt_point``) times every matching area.

    Box rule: latitude and longitude times 10^6, exactly, within the inclusive
    micro-degree bounds, for scans whose ``collecttype`` is in ``box_types``.
    Polygon rule: the point strictly inside the ring, for ``polygon_types``
    (every feed when None).  A scan in k areas gives k rows, duplicates kept.
    """
    _check_cell(cell)
    areas = _with_grid(_area_table(boxes, polygons), cell)
    cells = _with_cells(areas, cell).alias("a")
    lat, lon = F.col("s.gt_point.lat"), F.col("s.gt_point.lon")

    def own_cell(degrees: str) -> Column:
        side = F.col("_grid")
        known = F.when(F.col(degrees).isNotNull(), F.lit(0))
        return F.when(side == cell, _degree_cell(F.col(degrees), cell)).when(side == MICRO, _degree_cell(F.col(degrees), MICRO)).otherwise(known)

    # Nearly always the fine grid alone, so that no scan is repeated.
    grids = areas.agg(F.collect_set("grid").alias("grids")).scalar()
    s = scans.withColumn("_grid", F.explode(grids)).withColumns({
        "_cell_lat": own_cell("gt_point.lat"), "_cell_lon": own_cell("gt_point.lon"),
    }).alias("s")
    lat_u, lon_u = micro_degrees(lat), micro_degrees(lon)
    box_hit = (
        (F.col("a.kind") == "box")
        & _in_types(box_types)
        & lat_u.between(F.col("a.box_lat_lo"), F.col("a.box_lat_hi"))
        & lon_u.between(F.col("a.box_lon_lo"), F.col("a.box_lon_hi"))
    )
    poly_hit = (
        (F.col("a.kind") == "polygon")
        & _in_types(polygon_types)
        & strictly_inside(F.col("a.edges"), F.col("a.corner"), lon, lat)
    )
    joined = s.join(
        cells,
        (F.col("s._grid") == F.col("a.grid"))
        & (F.col("s._cell_lat") == F.col("a.cell_lat"))
        & (F.col("s._cell_lon") == F.col("a.cell_lon"))
        & (box_hit | poly_hit),
        "inner",
    )
    out_cols = columns or AREA_SCAN_FIELDS
    return joined.select(
        *[F.col("a.area_id") if c == "area_id" else F.col(f"s.{c}") for c in out_cols]
    )
