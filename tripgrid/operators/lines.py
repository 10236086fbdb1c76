"""Operators over raw landed trip lines (all fields still text).

Lines carry ``upload_id`` and ``line_no`` as lineage; every operator keeps
them so results can be traced back to a file and line.

Parsing runs in staged projections: each point is matched against its
pattern once (the numbers are then cut out with plain string functions),
each number is cast once, and validity flags and typed columns are derived from those
working columns.  Catalyst keeps the stages apart (it does not inline a
costly expression that is used more than once), so no regular expression
is evaluated twice for the same field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tripgrid.functions.points import POINT_PATTERN, snap_text
from tripgrid.functions.times import parse_trip_time, period_of_day
from tripgrid.functions.validation import REASON_ORDER, text_is_valid
from tripgrid.schemas import BRONZE_COLUMNS, COORDINATES

LINEAGE = ["upload_id", "line_no"]

# Working columns: number text, parsed double and validity of each point.
_POINTS = {"origin_coord": "_o", "destination_coord": "_d"}
_WORK = [f"{p}{suffix}" for p in _POINTS.values()
         for suffix in ("_m", "_lon_t", "_lat_t", "_lon", "_lat", "_ok")] + ["_ts", "_region_ok", "_datasource_ok"]
TYPED = [*COORDINATES, "trip_datetime", "period_of_day"]


def _finite(value: Column) -> Column:
    return F.coalesce(F.abs(value) < F.lit(float("inf")), F.lit(False))


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Lines with working columns: number texts, doubles and validity flags."""
    matched = [F.coalesce(F.col(field), F.lit("")).rlike(POINT_PATTERN).alias(f"{p}_m")
               for field, p in _POINTS.items()]
    stage0 = lines.select("*", *matched)
    texts = []
    for field, p in _POINTS.items():
        # Inside a matched point: "POINT (" is 7 characters and ")" closes it.
        inner = F.when(F.col(f"{p}_m"), F.expr(f"substring({field}, 8, length({field}) - 8)"))
        texts += [F.substring_index(inner, " ", 1).alias(f"{p}_lon_t"),
                  F.substring_index(inner, " ", -1).alias(f"{p}_lat_t")]
    stage1 = stage0.select("*", *texts, parse_trip_time(F.col("datetime")).alias("_ts"))
    numbers = [F.col(f"{p}_{axis}_t").try_cast("double").alias(f"{p}_{axis}")
               for p in _POINTS.values() for axis in ("lon", "lat")]
    stage2 = stage1.select("*", *numbers)
    flags = [(_finite(F.col(f"{p}_lon")) & _finite(F.col(f"{p}_lat"))).alias(f"{p}_ok") for p in _POINTS.values()]
    return stage2.select(
        "*", *flags,
        text_is_valid(F.col("region")).alias("_region_ok"),
        text_is_valid(F.col("datasource")).alias("_datasource_ok"),
    )


def _field_ok() -> dict[str, Column]:
    return {
        "region": F.col("_region_ok"), "datasource": F.col("_datasource_ok"),
        "origin_coord": F.col("_o_ok"), "destination_coord": F.col("_d_ok"),
        "datetime": F.col("_ts").isNotNull(),
    }


def _typed_columns(snapped: bool = True) -> list[Column]:
    cols = []
    for p, (lat_name, lon_name) in zip(_POINTS.values(), [COORDINATES[0:2], COORDINATES[2:4]]):
        ok = F.col(f"{p}_ok")
        if snapped:
            lat, lon = snap_text(F.col(f"{p}_lat_t")), snap_text(F.col(f"{p}_lon_t"))
        else:
            lat, lon = F.col(f"{p}_lat"), F.col(f"{p}_lon")
        cols += [F.when(ok, lat).alias(lat_name), F.when(ok, lon).alias(lon_name)]
    return cols


def checked_lines(lines: DataFrame) -> DataFrame:
    """Lines with ``reasons``, ``valid`` and the typed trip columns, working columns dropped.

    ``reasons`` lists the failed fields in reporting order (empty when valid);
    typed columns are NULL where their field does not parse.
    """
    ok = _field_ok()
    reasons = F.array_compact(F.array(*[F.when(~ok[name], F.lit(name)) for name in REASON_ORDER]))
    staged = parsed_lines(lines).select(
        "*", reasons.alias("reasons"), *_typed_columns(),
        F.col("_ts").alias("trip_datetime"), period_of_day(F.col("_ts")).alias("period_of_day"),
    )
    return staged.withColumn("valid", F.size("reasons") == 0).drop(*_WORK)


def parse_points(lines: DataFrame) -> DataFrame:
    """Four unrounded coordinates per line; a malformed point gives NULLs for both axes."""
    return parsed_lines(lines).select(*LINEAGE, *_typed_columns(snapped=False))


def snap_points(lines: DataFrame) -> DataFrame:
    """Coordinates snapped to the 0.1 degree grid from the digits as written."""
    return parsed_lines(lines).select(*LINEAGE, *_typed_columns())


def parse_trip_times(lines: DataFrame) -> DataFrame:
    """Wall-clock trip time of every line, NULL where the text is not an exact, real time."""
    return lines.select(*LINEAGE, parse_trip_time(F.col("datetime")).alias("trip_datetime"))


def label_period_of_day(lines: DataFrame) -> DataFrame:
    """Period of day of every line's trip time, NULL where the time does not parse."""
    return lines.select(*LINEAGE, period_of_day(parse_trip_time(F.col("datetime"))).alias("period_of_day"))


def with_reasons(lines: DataFrame) -> DataFrame:
    """Lines with ``reasons`` (failed fields, in reporting order) and ``valid``."""
    return checked_lines(lines).drop(*TYPED)


def validate_lines(lines: DataFrame) -> DataFrame:
    """Per line: whether it is valid and the fields that fail, in reporting order."""
    return with_reasons(lines).select(*LINEAGE, "valid", "reasons")


def rows_where(df: DataFrame, flag: str, columns: list[str]) -> DataFrame:
    """``columns`` of the rows of ``df`` whose boolean column ``flag`` is true.

    A plain ``filter`` would be pushed below the parsing projections, and
    Catalyst would then evaluate every pattern match and cast once in the
    filter and again in the projection.  Each row is instead packed into an
    array of one or zero elements and expanded, which keeps a single
    evaluation per row.
    """
    packed = F.slice(F.array(F.struct(*[F.col(c) for c in columns])), F.lit(1), F.col(flag).cast("int"))
    return df.select(F.inline(packed))


def valid_trips(lines: DataFrame) -> DataFrame:
    """Typed trip columns of the valid lines, with every other input column kept."""
    checked = checked_lines(lines)
    return rows_where(checked, "valid", [c for c in checked.columns if c not in ("reasons", "valid")])


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Invalid lines with their raw fields and ``reasons``."""
    checked = with_reasons(lines).withColumn("_invalid", ~F.col("valid"))
    return rows_where(checked, "_invalid", [c for c in lines.columns] + ["reasons"])


def to_bronze(lines: DataFrame, keep_line_no: bool = False) -> DataFrame:
    """Stored trip rows for the valid lines, repeats kept.

    Region and datasource are kept exactly as written; coordinates are snapped
    from their written digits, times are wall-clock.
    """
    cols = ["upload_id", "line_no", *BRONZE_COLUMNS[:-1]] if keep_line_no else BRONZE_COLUMNS
    return valid_trips(lines).select(*cols)


def split_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(stored trip rows of the valid lines, rejected lines with their reasons).

    Both come from the same checked lines; persist ``lines`` first when both
    halves are written, so the input is read and parsed once.  Together they
    hold every input line exactly once.
    """
    checked = checked_lines(lines)
    valid = rows_where(checked, "valid", BRONZE_COLUMNS)
    checked = checked.withColumn("_invalid", ~F.col("valid"))
    rejected = rows_where(checked, "_invalid", [*lines.columns, "reasons"])
    return valid, rejected


def quarantine_summary(lines: DataFrame) -> DataFrame:
    """Rejected lines per upload and failed field; a line failing two fields counts twice."""
    # A valid line has no reasons, so exploding them needs no filter.
    return (
        with_reasons(lines).select("upload_id", F.explode("reasons").alias("reason"))
        .groupBy("upload_id", "reason").agg(F.count(F.lit(1)).alias("lines"))
    )


def invalid_lines_by_datasource(lines: DataFrame) -> DataFrame:
    """Landed and invalid lines per exact datasource text (NULL is its own group)."""
    counts = with_reasons(lines).groupBy("datasource").agg(
        F.count(F.lit(1)).alias("lines"), F.count(F.when(~F.col("valid"), F.lit(1))).alias("invalid_lines")
    )
    return counts.withColumn("invalid_share", F.col("invalid_lines") / F.col("lines"))


__all__ = [
    "LINEAGE", "TYPED", "parsed_lines", "checked_lines", "parse_points", "snap_points", "parse_trip_times",
    "label_period_of_day", "with_reasons", "validate_lines", "rows_where", "valid_trips", "rejected_lines",
    "to_bronze", "split_lines", "quarantine_summary", "invalid_lines_by_datasource",
]
