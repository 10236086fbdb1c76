"""WKT point parsing and snapping to the 0.1 degree grid.

A landed point is valid only in the exact form ``POINT (<x> <y>)``: upper-case
``POINT``, one space, parentheses, and two finite numbers separated by one
space.  ``x`` is the longitude and ``y`` the latitude.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# A decimal number with optional sign, fraction and exponent.  NaN, infinity
# words and hexadecimal forms are not numbers here.
NUMBER = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
POINT_PATTERN = rf"^POINT \(({NUMBER}) ({NUMBER})\)\z"

# Grid precision: coordinates are snapped to one decimal place.
GRID_DECIMALS = 1

_INF = float("inf")


def _part(text: Column, group: int) -> Column:
    """Number text of one axis; empty (which casts to NULL) when the point is malformed."""
    return F.regexp_extract(F.coalesce(text, F.lit("")), POINT_PATTERN, group)


def _finite(number_text: Column) -> Column:
    value = number_text.try_cast("double")
    return F.when(F.abs(value) < F.lit(_INF), value)


def point_longitude(text: Column) -> Column:
    """Longitude (the first number) as the nearest double, or NULL."""
    lon, lat = _finite(_part(text, 1)), _finite(_part(text, 2))
    return F.when(lat.isNotNull(), lon)


def point_latitude(text: Column) -> Column:
    """Latitude (the second number) as the nearest double, or NULL."""
    lon, lat = _finite(_part(text, 1)), _finite(_part(text, 2))
    return F.when(lon.isNotNull(), lat)


def point_is_valid(text: Column) -> Column:
    """True when the text is an exact ``POINT (x y)`` with two finite numbers."""
    lon, lat = _finite(_part(text, 1)), _finite(_part(text, 2))
    return F.coalesce(lon.isNotNull() & lat.isNotNull(), F.lit(False))


def _no_negative_zero(value: Column) -> Column:
    return F.when(value == 0.0, F.lit(0.0)).otherwise(value)


def snap(value: Column, decimals: int = GRID_DECIMALS) -> Column:
    """Round a stored double to the grid, half away from zero.

    Spark rounds the shortest decimal form of the double, so a value widened
    from a 32-bit float (50.099998474121094) lands on the same cell as 50.1.
    """
    return _no_negative_zero(F.round(value, decimals))


def snap_text(number_text: Column, decimals: int = GRID_DECIMALS) -> Column:
    """Round a number *as written* to the grid, half away from zero.

    The text is read as an exact decimal, so ``14.55`` rounds to 14.6 and
    ``20.24999999`` to 20.2 regardless of binary representation; the result is
    the double nearest the rounded decimal.  Numbers too large for the decimal
    form fall back to rounding the double.
    """
    exact = F.round(number_text.try_cast("decimal(38,30)"), decimals).cast("double")
    fallback = F.round(_finite(number_text), decimals)
    return _no_negative_zero(F.coalesce(exact, fallback))


def snapped_point(text: Column) -> tuple[Column, Column]:
    """(latitude, longitude) of a point, each snapped from its written digits."""
    lon_text, lat_text = _part(text, 1), _part(text, 2)
    ok = _finite(lon_text).isNotNull() & _finite(lat_text).isNotNull()
    return F.when(ok, snap_text(lat_text)), F.when(ok, snap_text(lon_text))
