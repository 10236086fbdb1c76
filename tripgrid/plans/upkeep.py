"""Upkeep of the stored tables: compaction, silver totals, one calendar, one spelling, feed files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from tripgrid.functions.points import snap
from tripgrid.operators import reports, weeks
from tripgrid.operators.analytics import fold_region
from tripgrid.operators.headers import bound_fields, header_places, missing_fields, split_fields
from tripgrid.operators.lines import to_bronze
from tripgrid.plans.ingestion import TripStore, ingest_batch, rebuild_silver
from tripgrid.schemas import BRONZE_COLUMNS, COORDINATES
from tripgrid.session import scratch_path
from tripgrid.sources import day_tables, sinks
from tripgrid.sources.tables import TripTables, read_table


# -- files per arrival day -----------------------------------------------------------

def compact_uploads(rows: DataFrame, uploads: DataFrame, path: str) -> DataFrame:
    """Store ``rows`` of many uploads at ``path`` in files per arrival day; return the table read back.

    The number of files grows with days and data size, not with uploads.  Days that
    ``rows`` has no upload of stay as they are, so newer days can be added later.
    Uploads that ``uploads`` doesn't list share the folder without a date.
    """
    dated = rows.join(day_tables.with_days(rows, uploads), "upload_id").select(*rows.columns, "arrival_date")
    day_tables.write_days(dated, path)
    return rows.sparkSession.read.schema(dated.schema).parquet(path)


def replace_compacted_upload(rows: DataFrame, upload_id: int, path: str) -> None:
    """Replace one upload in a compacted table; other uploads of its day keep their rows.

    The upload must be stored already.  Only its day is rewritten.  ``rows`` may be empty.
    """
    days = rows.sparkSession.read.parquet(path).filter(F.col("upload_id") == upload_id).select("upload_id", "arrival_date").distinct()
    found = days.collect()
    if len(found) != 1:
        raise ValueError(f"upload {upload_id} is stored on {len(found)} arrival days, not on one")
    day_tables.replace_uploads(rows, path, rows.sparkSession.createDataFrame(found, days.schema))


# -- silver totals -------------------------------------------------------------------

def silver_totals(spark: SparkSession, silver_path: str, totals_path: str) -> DataFrame:
    """Total similar-trip counts from the stored per-upload counts alone; replaces older totals."""
    totals = sinks.read_silver(spark, silver_path).groupBy(*reports.SILVER_KEYS).agg(F.sum("number_of_trips").alias("number_of_trips"))
    totals.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(totals_path)
    return spark.read.parquet(totals_path)


# -- calendar ------------------------------------------------------------------------

def rebuild_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """One calendar for all stored trips: whole years, Sunday to Saturday, numbered throughout."""
    span = TripTables(spark, folder).bronze().agg(F.year(F.min("trip_datetime")).alias("first"), F.year(F.max("trip_datetime")).alias("last")).first()
    first, last = span["first"] or 1970, span["last"] or 1970
    calendar = weeks.week_calendar(spark, dt.date(first, 1, 1), dt.date(last, 12, 31))
    path = scratch_path(spark, "calendar") + "/dim_number_of_week.parquet"
    calendar.filter(F.lit(span["first"] is not None)).write.parquet(path)
    return spark.read.parquet(path).select("start_date", "end_date", weeks.WEEK)


REBUILD_CALENDAR_SQL = """
with span as (select make_date(year(min(trip_datetime)), 1, 1) as a, make_date(year(max(trip_datetime)), 12, 31) as b from trips_bronze),
sundays as (select a, unnest(generate_series(a - dayofweek(a)::int, b, interval 7 days))::date as s from span)
select greatest(s, a) as start_date, s + 6 as end_date, row_number() over (order by s)::int as number_of_the_week from sundays
"""


# -- one spelling --------------------------------------------------------------------

def common_spellings(trips: DataFrame, column: str) -> DataFrame:
    """``column, spelling``: for each text with a more common variant, that variant.

    Variants differ in case, surrounding white space or Unicode composition only.
    """
    counts = trips.groupBy(column).agg(F.count("*").alias("n")).withColumn("folded", fold_region(column))
    best = counts.groupBy("folded").agg(F.min_by(column, F.struct(-F.col("n"), F.col(column))).alias("spelling"))
    return counts.join(best, "folded").filter(F.col(column) != F.col("spelling")).select(column, "spelling")


def clean_trips(trips: DataFrame) -> DataFrame:
    """Trips with one spelling per region and datasource and exact one-decimal coordinates."""
    cleaned = trips
    for column in ("region", "datasource"):
        cleaned = cleaned.join(common_spellings(trips, column), column, "left").withColumn(column, F.coalesce("spelling", column)).drop("spelling")
    return cleaned.withColumns({c: snap(F.col(c)) for c in COORDINATES}).select(*BRONZE_COLUMNS)


def clean_stored_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The stored trips rewritten with one spelling, and their silver counts rebuilt."""
    tables, bronze = TripTables(spark, folder), scratch_path(spark, "bronze")
    compact_uploads(clean_trips(tables.bronze()), tables.uploads(), bronze)
    cleaned = sinks.read_bronze(spark, bronze)
    rebuild_silver(cleaned, scratch_path(spark, "silver"))
    return cleaned


def _spelling_sql(column: str) -> str:
    return f"""(select {column} as text, first_value({column}) over (partition by lower(trim(nfc_normalize({column}))) order by n desc, {column}) as spelling
      from (select {column}, count(*) as n from trips_bronze group by 1))"""


CLEAN_STORED_TRIPS_SQL = f"""
select r.spelling as region, d.spelling as datasource, {", ".join(f"round({c}, 1) + 0.0 as {c}" for c in COORDINATES)},
       trip_datetime, period_of_day, upload_id
from trips_bronze t join {_spelling_sql("region")} r on t.region = r.text join {_spelling_sql("datasource")} d on t.datasource = d.text
"""


# -- withdrawn data ------------------------------------------------------------------

def erase_datasource(spark: SparkSession, store: TripStore, datasource: str = "swift_ride") -> None:
    """Remove every stored trip of a datasource, from bronze and from the counts made of it.

    Spellings that differ in case, surrounding white space or Unicode composition are the
    same datasource.  Only days that hold such trips are rewritten; other rows keep every
    stored value.
    """
    trips = sinks.read_bronze(spark, store.bronze)
    wanted = spark.createDataFrame([(datasource,)], "wanted string").select(fold_region("wanted").alias("folded"))
    spellings = trips.select("datasource").distinct().withColumn("folded", fold_region("datasource")).join(wanted, "folded").select("datasource")
    uploads = day_tables.with_days(trips.join(spellings, "datasource", "left_semi"), store.uploads)
    # Written down first, as the job is about to replace the files that both are read from.
    folder = scratch_path(spark, "erase")
    uploads.write.parquet(f"{folder}/uploads")
    uploads = spark.read.parquet(f"{folder}/uploads")
    trips.join(uploads, "upload_id", "left_semi").join(spellings, "datasource", "left_anti").select(*BRONZE_COLUMNS).write.parquet(f"{folder}/left")
    left = spark.read.parquet(f"{folder}/left")
    # Bronze comes last: a run that stops before it finds the same trips again.
    day_tables.replace_uploads(reports.similar_trips(left, per_upload=True), store.silver, uploads)
    if store.daily_counts:
        day_tables.replace_uploads(weeks.upload_counts(left), store.daily_counts, uploads)
    day_tables.replace_uploads(left, store.bronze, uploads)


# -- feed files ----------------------------------------------------------------------

def bind_feed_lines(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Trip lines of whole files, bound by header name, and the files whose header lacks a field.

    ``files`` has ``upload_id, line_no, line``; line 1 is the file's header, which may
    hold further columns.  Returns ``upload_id, line_no`` and the five fields as text,
    and ``upload_id, missing_fields``.  Quoted fields may hold the separator.  Empty
    fields, and those missing at the end of a line, are NULL.
    """
    headers = files.groupBy("upload_id").agg(F.min(F.when(F.col("line_no") == 1, F.col("line"))).alias("header"))
    headers = headers.withColumn("places", header_places(F.col("header"))).withColumn("missing_fields", missing_fields(F.col("places")))
    complete = F.size("missing_fields") == 0
    lines = (files.filter("line_no > 1 and line <> ''").join(headers.filter(complete).select("upload_id", "places"), "upload_id")
             .withColumn("values", split_fields(F.col("line"))).select("upload_id", "line_no", *bound_fields(F.col("values"), F.col("places"))))
    return lines, headers.filter(~complete).select("upload_id", "missing_fields")


def ingest_feed(files: DataFrame, store: TripStore, rejected_path: str) -> DataFrame:
    """Ingest whole feed files; return the trips of their valid lines with ``line_no``.

    Invalid lines go to quarantine.  A file whose header lacks a field is rejected
    whole and recorded at ``rejected_path`` with the names it lacks.  A retry adds nothing.
    """
    lines, rejected = bind_feed_lines(files)
    day_tables.replace_uploads(rejected, rejected_path, day_tables.with_days(files, store.uploads))
    ingest_batch(lines, store, on_invalid="quarantine")
    return to_bronze(lines, keep_line_no=True)


def ingest_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """The trips of all feed files, ingested into fresh tables."""
    return ingest_feed(read_table(spark, folder, "feed_file_lines"), TripStore.new(spark), scratch_path(spark, "rejected-files"))
