"""Shared SQL fragments for the cross-check statements (DuckDB dialect).

They restate the parsing and snapping rules of ``tripgrid.functions`` in
plain SQL so that tests can compare every job with an independent statement.
"""


def snap_sql(x: str) -> str:
    """Stored double rounded to one decimal, half away from zero, never -0.0."""
    return f"(round({x}, 1) + 0.0)"


NUMBER_RE = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
POINT_RE = rf"^POINT \(({NUMBER_RE}) ({NUMBER_RE})\)$"
TIME_RE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}$"


def point_part_sql(p: str, group: int) -> str:
    """Number text of one axis of a point, NULL when the point is malformed."""
    return f"(case when regexp_full_match({p}, '{POINT_RE}') then regexp_extract({p}, '{POINT_RE}', {group}) end)"


def point_ok_sql(p: str) -> str:
    """Whether a point text is an exact ``POINT (x y)`` with two finite numbers."""
    a = f"try_cast({point_part_sql(p, 1)} as double)"
    b = f"try_cast({point_part_sql(p, 2)} as double)"
    return f"coalesce(isfinite({a}) and isfinite({b}), false)"


def snap_text_sql(t: str) -> str:
    """A written number rounded to one decimal, half away from zero."""
    return (f"(coalesce(round(try_cast({t} as decimal(38,30)), 1)::double, "
            f"round(try_cast({t} as double), 1)) + 0.0)")


def coord_sql(p: str, axis: str) -> str:
    """Snapped latitude (``axis='lat'``) or longitude of a point text, NULL if invalid."""
    group = 2 if axis == "lat" else 1
    return f"(case when {point_ok_sql(p)} then {snap_text_sql(point_part_sql(p, group))} end)"


def raw_coord_sql(p: str, axis: str) -> str:
    """Unrounded latitude or longitude of a point text, NULL if invalid."""
    group = 2 if axis == "lat" else 1
    return f"(case when {point_ok_sql(p)} then try_cast({point_part_sql(p, group)} as double) end)"


def time_sql(t: str) -> str:
    """Wall-clock time of an exact ``dd/MM/yyyy HH:mm`` text, else NULL."""
    return f"(case when regexp_full_match({t}, '{TIME_RE}') then try_strptime({t}, '%d/%m/%Y %H:%M') end)"


def text_ok_sql(t: str) -> str:
    """Whether a text is present, non-empty and at most 100 characters."""
    return f"coalesce(length({t}) between 1 and 100, false)"


def period_sql(ts: str) -> str:
    """Period-of-day label of a time."""
    return (f"(case when hour({ts}) <= 5 then 'Dawn' when hour({ts}) <= 11 then 'Morning' "
            f"when hour({ts}) <= 17 then 'Afternoon' when hour({ts}) <= 23 then 'Night' end)")


VALID_LINE_SQL = (
    f"({text_ok_sql('region')} and {text_ok_sql('datasource')} and {point_ok_sql('origin_coord')} "
    f"and {point_ok_sql('destination_coord')} and {time_sql('datetime')} is not null)"
)

# Bronze rows derived from the valid landed lines.
LANDED_BRONZE_SQL = f"""
select region, datasource,
       {coord_sql('origin_coord', 'lat')} as origin_latitude,
       {coord_sql('origin_coord', 'lon')} as origin_longitude,
       {coord_sql('destination_coord', 'lat')} as destiny_latitude,
       {coord_sql('destination_coord', 'lon')} as destiny_longitude,
       {time_sql('datetime')} as trip_datetime,
       {period_sql(time_sql('datetime'))} as period_of_day,
       upload_id, line_no
from trip_lines where {VALID_LINE_SQL}
"""

# Calendar rows expanded to their days (reversed rows contain no day).
CALENDAR_DAYS_SQL = """
select unnest(generate_series(start_date, end_date, interval 1 day))::date as d,
       number_of_the_week, start_date, end_date
from dim_number_of_week where start_date <= end_date
"""


def weekly_average_sql(trips_sql: str, by: str | None, name: str = "weekly_average_number_of_trips") -> str:
    """Sum of weekly counts over non-NULL weeks (integer division), per ``by`` or overall."""
    key = f"{by}, " if by else ""
    group = f"group by {by}" if by else ""
    return f"""
with t as ({trips_sql}),
days as ({CALENDAR_DAYS_SQL}),
w as (select {key} days.number_of_the_week, count(*) as n
      from t left join days on cast(t.trip_datetime as date) = days.d
      group by all)
select {key} (case when count(number_of_the_week) = 0 then null
             else sum(n) // count(number_of_the_week) end)::bigint as {name}
from w {group}
"""
