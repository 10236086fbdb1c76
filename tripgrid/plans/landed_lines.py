"""Jobs over the landed trip lines: parsing, validation and upload audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tripgrid.operators import lines as ops
from tripgrid.operators import uploads as audits
from tripgrid.plans.sql_common import (
    LANDED_BRONZE_SQL, VALID_LINE_SQL, coord_sql, period_sql, point_ok_sql, raw_coord_sql,
    text_ok_sql, time_sql,
)
from tripgrid.schemas import RAW_FIELDS
from tripgrid.session import scratch_path
from tripgrid.sources.tables import TripTables

# Lag, in days, beyond which a landed trip counts as late.
DEFAULT_LATE_DAYS = 7


def parse_points(spark: SparkSession, folder: str) -> DataFrame:
    """Unrounded coordinates of every landed line's two points."""
    return ops.parse_points(TripTables(spark, folder).lines())


PARSE_POINTS_SQL = f"""
select upload_id, line_no,
       {raw_coord_sql('origin_coord', 'lat')} as origin_latitude, {raw_coord_sql('origin_coord', 'lon')} as origin_longitude,
       {raw_coord_sql('destination_coord', 'lat')} as destiny_latitude,
       {raw_coord_sql('destination_coord', 'lon')} as destiny_longitude
from trip_lines
"""


def snap_to_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Coordinates of every landed line snapped to the 0.1 degree grid from the written digits."""
    return ops.snap_points(TripTables(spark, folder).lines())


SNAP_TO_GRID_SQL = f"""
select upload_id, line_no,
       {coord_sql('origin_coord', 'lat')} as origin_latitude, {coord_sql('origin_coord', 'lon')} as origin_longitude,
       {coord_sql('destination_coord', 'lat')} as destiny_latitude, {coord_sql('destination_coord', 'lon')} as destiny_longitude
from trip_lines
"""


def parse_trip_times(spark: SparkSession, folder: str) -> DataFrame:
    """Wall-clock trip time of every landed line."""
    return ops.parse_trip_times(TripTables(spark, folder).lines())


PARSE_TRIP_TIMES_SQL = f"select upload_id, line_no, {time_sql('datetime')} as trip_datetime from trip_lines"


def label_period_of_day(spark: SparkSession, folder: str) -> DataFrame:
    """Period of day of every landed line."""
    return ops.label_period_of_day(TripTables(spark, folder).lines())


LABEL_PERIOD_OF_DAY_SQL = f"select upload_id, line_no, {period_sql(time_sql('datetime'))} as period_of_day from trip_lines"

_REASONS_SQL = (
    "list_filter([" + ", ".join([
        f"case when not {text_ok_sql('region')} then 'region' end",
        f"case when not {text_ok_sql('datasource')} then 'datasource' end",
        f"case when not {point_ok_sql('origin_coord')} then 'origin_coord' end",
        f"case when not {point_ok_sql('destination_coord')} then 'destination_coord' end",
        f"case when {time_sql('datetime')} is null then 'datetime' end",
    ]) + "], lambda x: x is not null)"
)


def validate_trip_lines(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Validity and failed fields of every landed line.

    Each line is parsed once: the checked lines are written to ``quarantine`` (a fresh
    location by default), split by ``valid``, and the result is a read of them.  Those in
    ``valid=false`` keep their raw fields for review; valid ones leave them empty.  The job
    covers the whole landing folder, so the table is rewritten as a whole.
    """
    path = quarantine or scratch_path(spark, "quarantine")
    raw = [F.when(~F.col("valid"), F.col(name)).alias(name) for name in RAW_FIELDS]
    checked = ops.with_reasons(TripTables(spark, folder).lines()).select("upload_id", "line_no", *raw, "reasons", "valid")
    checked.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("valid").parquet(path)
    return spark.read.schema(checked.schema).parquet(path).select("upload_id", "line_no", "valid", "reasons")


VALIDATE_TRIP_LINES_SQL = f"""
select upload_id, line_no, len(r) = 0 as valid, r as reasons
from (select upload_id, line_no, {_REASONS_SQL} as r from trip_lines)
"""


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected landed lines per upload and failed field."""
    return ops.quarantine_summary(TripTables(spark, folder).lines())


QUARANTINE_SUMMARY_SQL = f"""
select upload_id, reason, count(*) as lines
from (select upload_id, unnest({_REASONS_SQL}) as reason from trip_lines) group by 1, 2
"""


def invalid_lines_by_datasource(spark: SparkSession, folder: str) -> DataFrame:
    """Which feeds send bad lines: landed and invalid lines per datasource text."""
    return ops.invalid_lines_by_datasource(TripTables(spark, folder).lines())


INVALID_LINES_BY_DATASOURCE_SQL = f"""
select datasource, count(*) as lines, count(*) filter (not {VALID_LINE_SQL}) as invalid_lines,
       (count(*) filter (not {VALID_LINE_SQL})) / count(*) as invalid_share
from trip_lines group by datasource
"""


def to_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Typed trip rows of the valid landed lines, with their upload and line number."""
    return ops.to_bronze(TripTables(spark, folder).lines(), keep_line_no=True)


TO_BRONZE_SQL = f"""
select upload_id, line_no, region, datasource, origin_latitude, origin_longitude, destiny_latitude,
       destiny_longitude, trip_datetime, period_of_day from ({LANDED_BRONZE_SQL})
"""


def tag_upload_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """File name and arrival time of every landed line's upload."""
    tables = TripTables(spark, folder)
    return audits.tag_upload_lineage(tables.lines(), tables.uploads())


TAG_UPLOAD_LINEAGE_SQL = """
select l.upload_id, l.line_no, u.file_name, u.uploaded_at
from trip_lines l left join uploads u using (upload_id)
"""


def upload_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Landed versus declared line counts of every landed upload."""
    tables = TripTables(spark, folder)
    return audits.upload_completeness(tables.lines(), tables.uploads())


UPLOAD_COMPLETENESS_SQL = """
select upload_id, u.declared_lines, count(*) as landed_lines,
       case when u.declared_lines is null then 'undeclared' when count(*) = u.declared_lines then 'complete'
            when count(*) < u.declared_lines then 'short' else 'excess' end as status
from trip_lines l left join uploads u using (upload_id) group by upload_id, u.declared_lines
"""


def repeated_trip_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line contents repeated within one landed upload."""
    return audits.repeated_trip_lines(TripTables(spark, folder).lines())


REPEATED_TRIP_LINES_SQL = """
select upload_id, region, origin_coord, destination_coord, datetime, datasource, count(*) as occurrences
from trip_lines group by all having count(*) >= 2
"""


def duplicate_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Landed uploads that repeat an earlier landed upload line for line."""
    tables = TripTables(spark, folder)
    return audits.duplicate_uploads(tables.lines(), tables.uploads())


DUPLICATE_UPLOADS_SQL = """
with c as (select upload_id, count(*) as n,
                  string_agg(concat_ws(chr(31), line_no, coalesce(region, chr(0)), coalesce(origin_coord, chr(0)),
                             coalesce(destination_coord, chr(0)), coalesce(datetime, chr(0)),
                             coalesce(datasource, chr(0))), chr(30) order by line_no) as content
           from trip_lines group by upload_id),
o as (select c.*, u.uploaded_at,
             first_value(upload_id) over (partition by n, content order by u.uploaded_at, upload_id) as original
      from c left join uploads u using (upload_id))
select upload_id, original as original_upload_id from o where upload_id <> original
"""


def late_arriving_trips(spark: SparkSession, folder: str, days: int = DEFAULT_LATE_DAYS) -> DataFrame:
    """Valid landed lines that arrived more than ``days`` days after their trip."""
    tables = TripTables(spark, folder)
    return audits.late_arriving_trips(tables.lines(), tables.uploads(), days)


_LAGS_SQL = f"""
select b.upload_id, b.line_no, b.datasource, b.trip_datetime, u.uploaded_at,
       floor((epoch_us(u.uploaded_at) - epoch_us(b.trip_datetime)) / 60000000)::bigint as lag_minutes
from ({LANDED_BRONZE_SQL}) b join uploads u using (upload_id)
"""

LATE_ARRIVING_TRIPS_SQL = f"""
select upload_id, line_no, trip_datetime, uploaded_at, lag_minutes from ({_LAGS_SQL})
where lag_minutes > {DEFAULT_LATE_DAYS} * 1440
"""


def partially_ingested_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Uploads with both stored rows and landed lines, with the counts a repair needs."""
    tables = TripTables(spark, folder)
    return audits.partially_ingested_uploads(tables.lines(), tables.bronze())


PARTIALLY_INGESTED_UPLOADS_SQL = f"""
with s as (select upload_id, count(*) as stored_rows from trips_bronze group by 1),
l as (select upload_id, count(*) as landed_lines, count(*) filter ({VALID_LINE_SQL}) as valid_lines
      from trip_lines group by 1)
select upload_id, stored_rows, landed_lines, valid_lines from s join l using (upload_id)
"""


def approx_lag_percentiles_by_datasource(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile arrival lag per datasource."""
    tables = TripTables(spark, folder)
    return audits.approx_lag_percentiles(tables.lines(), tables.uploads())


def dedupe_reuploaded_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Stored trips with the rows of re-uploaded copies left out."""
    tables = TripTables(spark, folder)
    return audits.dedupe_reuploaded_trips(tables.bronze(), tables.uploads())


DEDUPE_REUPLOADED_TRIPS_SQL = """
with c as (select upload_id, count(*) as n,
                  string_agg(concat_ws(chr(31), region, datasource, round(origin_latitude, 1) + 0.0,
                             round(origin_longitude, 1) + 0.0, round(destiny_latitude, 1) + 0.0,
                             round(destiny_longitude, 1) + 0.0, trip_datetime, period_of_day), chr(30)
                             order by region, datasource, round(origin_latitude, 1), round(origin_longitude, 1),
                             round(destiny_latitude, 1), round(destiny_longitude, 1), trip_datetime,
                             period_of_day) as content
           from trips_bronze group by upload_id),
o as (select c.*, first_value(upload_id) over (partition by n, content order by u.uploaded_at, upload_id) as original
      from c left join uploads u using (upload_id))
select b.* from trips_bronze b join o using (upload_id) where o.upload_id = o.original
"""
