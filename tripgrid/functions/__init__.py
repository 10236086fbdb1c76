"""Column expressions for parsing and checking trip fields.

All of these are built from Spark's own SQL functions, so they run inside
whole-stage code generation and never leave the JVM.
"""

from tripgrid.functions.points import point_latitude, point_longitude, point_is_valid, snap, snap_text
from tripgrid.functions.times import parse_trip_time, period_of_day, trip_date, epoch_minutes_utc
from tripgrid.functions.validation import REASON_ORDER, text_is_valid

__all__ = [
    "point_latitude", "point_longitude", "point_is_valid", "snap", "snap_text",
    "parse_trip_time", "period_of_day", "trip_date", "epoch_minutes_utc",
    "REASON_ORDER", "text_is_valid",
]
