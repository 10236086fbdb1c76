"""Grid cells, bounding boxes and spatial grouping of stored trips.

Stored coordinates are compared on the 0.1 degree grid: a value is first
snapped (rounded half away from zero), so a 32-bit artefact like
50.099998474121094 falls in the 50.1 cell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tripgrid.functions.points import snap
from tripgrid.operators import reports
from tripgrid.operators.joins import bounded_broadcast
from tripgrid.schemas import COORDINATES

# Half a grid step plus slack: a value whose snapped cell lies in [lo, hi] is
# always inside [lo - MARGIN, hi + MARGIN].  Used for a pushable pre-filter.
_MARGIN = 0.051


def snapped(df: DataFrame, columns: list[str] = COORDINATES) -> DataFrame:
    """Replace stored coordinates by their grid cells."""
    return df.withColumns({c: snap(F.col(c)) for c in columns})


def box_bounds(lat1: float, lon1: float, lat2: float, lon2: float) -> tuple[float, float, float, float]:
    """(min_lat, max_lat, min_lon, max_lon) of two opposite corners, in any order."""
    return min(lat1, lat2), max(lat1, lat2), min(lon1, lon2), max(lon1, lon2)


def normalize_boxes(boxes: DataFrame) -> DataFrame:
    """Ordered bounds for every stored box; swapping its corners changes nothing."""
    return boxes.select(
        "box_id", "box_name",
        F.least("lat1", "lat2").alias("min_lat"), F.greatest("lat1", "lat2").alias("max_lat"),
        F.least("lon1", "lon2").alias("min_lon"), F.greatest("lon1", "lon2").alias("max_lon"),
    )


def filter_box(trips: DataFrame, lat1: float, lon1: float, lat2: float, lon2: float) -> DataFrame:
    """Trips whose origin and destination cells both lie in the box, edges included.

    A raw-value range a little wider than the box is tested first: Parquet can
    use it to skip row groups, and it never drops a trip whose snapped cell is
    inside.  The exact test on snapped values follows.
    """
    min_lat, max_lat, min_lon, max_lon = box_bounds(lat1, lon1, lat2, lon2)
    coarse = (
        F.col("origin_latitude").between(min_lat - _MARGIN, max_lat + _MARGIN)
        & F.col("destiny_latitude").between(min_lat - _MARGIN, max_lat + _MARGIN)
        & F.col("origin_longitude").between(min_lon - _MARGIN, max_lon + _MARGIN)
        & F.col("destiny_longitude").between(min_lon - _MARGIN, max_lon + _MARGIN)
    )
    exact = (
        snap(F.col("origin_latitude")).between(min_lat, max_lat)
        & snap(F.col("destiny_latitude")).between(min_lat, max_lat)
        & snap(F.col("origin_longitude")).between(min_lon, max_lon)
        & snap(F.col("destiny_longitude")).between(min_lon, max_lon)
    )
    return trips.filter(coarse).filter(exact)


# Side of the square tiles used to index boxes, in degrees.
TILE_DEGREES = 1.0


def _tile(value):
    return F.floor(value / F.lit(TILE_DEGREES)).cast("int")


def box_tiles(boxes: DataFrame) -> DataFrame:
    """Every (box, tile) pair whose tile overlaps the box's bounds.

    A box covering many tiles yields many rows, but the count depends only on
    the box's area, never on the trips.
    """
    bounds = normalize_boxes(boxes).drop("box_name")
    return bounds.select(
        "*",
        F.explode(F.sequence(_tile(F.col("min_lat")), _tile(F.col("max_lat")))).alias("tile_lat"),
    ).select(
        "*",
        F.explode(F.sequence(_tile(F.col("min_lon")), _tile(F.col("max_lon")))).alias("tile_lon"),
    )


def route_days_in_boxes(trips: DataFrame, boxes: DataFrame) -> DataFrame:
    """Trips ``n`` per ``box_id`` and ``trip_date``, for every box that has any.

    Instead of a nested-loop join of trips against boxes, each box is expanded to
    the grid tiles it overlaps and joined on the tile of the trip's origin (an
    equi-join against a small, size-checked table, so the trips aren't shuffled);
    the exact bounds are then tested on the matches.  A trip may be in several boxes.
    """
    tiles = bounded_broadcast(box_tiles(boxes))
    routes = trips.select(*[snap(F.col(c)).alias(c) for c in COORDINATES], F.to_date("trip_datetime").alias("trip_date"))
    routes = routes.withColumns({
        "tile_lat": _tile(F.col("origin_latitude")), "tile_lon": _tile(F.col("origin_longitude")),
    })
    inside = (
        F.col("origin_latitude").between(F.col("min_lat"), F.col("max_lat"))
        & F.col("destiny_latitude").between(F.col("min_lat"), F.col("max_lat"))
        & F.col("origin_longitude").between(F.col("min_lon"), F.col("max_lon"))
        & F.col("destiny_longitude").between(F.col("min_lon"), F.col("max_lon"))
    )
    return (routes.join(tiles, ["tile_lat", "tile_lon"]).filter(inside)
            .groupBy("box_id", "trip_date").agg(F.count("*").alias("n")))


def boxes_of_cells(cells: DataFrame, boxes: DataFrame) -> DataFrame:
    """``latitude, longitude, box_id`` for every box that holds a cell, edges included."""
    tiled = cells.withColumns({"tile_lat": _tile(F.col("latitude")), "tile_lon": _tile(F.col("longitude"))})
    inside = F.col("latitude").between(F.col("min_lat"), F.col("max_lat")) & F.col("longitude").between(F.col("min_lon"), F.col("max_lon"))
    return tiled.join(box_tiles(boxes), ["tile_lat", "tile_lon"]).filter(inside).select("latitude", "longitude", "box_id")


def trips_between_boxes(trips: DataFrame, boxes: DataFrame) -> DataFrame:
    """Trips from each box to each box per period of day; an end in no box has the box NULL.

    Trips are counted per route first, and boxes are looked up once per cell.
    """
    routes = reports.similar_trips(trips).groupBy(*COORDINATES, "period_of_day").agg(F.sum("number_of_trips").alias("trips"))
    ends = {"origin": COORDINATES[:2], "destination": COORDINATES[2:]}
    cells = [routes.select(F.col(lat).alias("latitude"), F.col(lon).alias("longitude")) for lat, lon in ends.values()]
    held = boxes_of_cells(cells[0].union(cells[1]).distinct(), boxes)
    for end, (lat, lon) in ends.items():
        own = held.select(F.col("latitude").alias(lat), F.col("longitude").alias(lon), F.col("box_id").alias(f"{end}_box_id"))
        routes = routes.join(own, [lat, lon], "left")
    return routes.groupBy("origin_box_id", "destination_box_id", "period_of_day").agg(F.sum("trips").alias("trips"))
