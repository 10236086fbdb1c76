"""Ingestion jobs: landed lines into bronze, silver, daily counts, snapshots and quarantine.

The order of work protects the stored tables, which share no transaction:

1. validate every line of the batch (nothing is written before this);
2. in ``'fail'`` mode stop if any line is invalid; otherwise write the
   invalid lines, with their reasons, to quarantine;
3. replace the batch's uploads in bronze;
4. replace those uploads' counts from the same rows.

Every table has files per arrival day and replaces an upload as a whole, so rerunning
any step never duplicates rows (see :mod:`tripgrid.sources.day_tables`).  The parsed batch
is persisted once and reused by every write instead of being re-read and re-parsed per
output.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tripgrid.operators import reports, weeks
from tripgrid.operators.lines import checked_lines, to_bronze
from tripgrid.plans.sql_common import LANDED_BRONZE_SQL, VALID_LINE_SQL, snap_sql
from tripgrid.schemas import BRONZE_COLUMNS, RAW_FIELDS
from tripgrid.session import scratch_path
from tripgrid.sources import day_tables, landing, sinks
from tripgrid.sources.tables import TripTables


class InvalidUploadError(ValueError):
    """Raised in ``'fail'`` mode when an upload has invalid lines."""


@dataclass
class TripStore:
    """Locations of the stored tables an ingest writes to.

    Those left out aren't written.  ``uploads`` tells the arrival time of each upload,
    which decides where its rows lie; without it all rows share one folder.  ``rejected``
    takes files whose header lacks a field, which otherwise fail the ingest.
    """

    bronze: str
    silver: str
    quarantine: str
    snapshots: str | None = None
    daily_counts: str | None = None
    rejected: str | None = None
    uploads: DataFrame | None = None

    @classmethod
    def new(cls, spark: SparkSession, uploads: DataFrame | None = None, **others: str) -> TripStore:
        """A store of fresh tables in the shared scratch folder."""
        return cls(*(scratch_path(spark, name) for name in ("bronze", "silver", "quarantine")), uploads=uploads, **others)


def _checked(lines: DataFrame) -> DataFrame:
    """Lines with validity, reasons and typed trip columns, persisted for reuse."""
    return checked_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)


def _quarantine_rows(checked: DataFrame) -> DataFrame:
    return checked.filter(~F.col("valid")).select("upload_id", "line_no", *RAW_FIELDS, "reasons")


def _bronze_rows(checked: DataFrame) -> DataFrame:
    return checked.filter(F.col("valid")).select(*BRONZE_COLUMNS)


def _write_batch(checked: DataFrame, store: TripStore, quarantine: bool) -> None:
    """Quarantine (optionally), bronze and count writes of a persisted, checked batch.

    Counts are taken from the same persisted rows that bronze receives, so the freshly
    written files are not listed and read back.  An upload that now has only valid or only
    invalid lines loses its older rows in the tables that get none.
    """
    uploads = day_tables.with_days(checked, store.uploads).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if quarantine or day_tables.path_exists(checked.sparkSession, store.quarantine):
            day_tables.replace_uploads(_quarantine_rows(checked), store.quarantine, uploads)
        rows = _bronze_rows(checked)
        day_tables.replace_uploads(rows, store.bronze, uploads)
        if store.snapshots:
            day_tables.replace_uploads(rows, store.snapshots, uploads)
        day_tables.replace_uploads(reports.similar_trips(rows, per_upload=True), store.silver, uploads)
        if store.daily_counts:
            day_tables.replace_uploads(weeks.upload_counts(rows), store.daily_counts, uploads)
    finally:
        uploads.unpersist()


def ingest_batch(lines: DataFrame, store: TripStore, on_invalid: str = "quarantine") -> DataFrame:
    """Ingest every upload present in ``lines`` and return their bronze rows as stored.

    ``on_invalid='fail'`` rejects an upload that has any invalid line: none of
    its rows are written anywhere.  ``'quarantine'`` writes the valid lines and
    diverts the invalid ones with their reasons.
    """
    if on_invalid not in ("fail", "quarantine"):
        raise ValueError("on_invalid must be 'fail' or 'quarantine'")
    spark = lines.sparkSession
    persisted = _checked(lines)
    try:
        checked = persisted
        if on_invalid == "fail":
            rejected = persisted.filter(~F.col("valid")).select("upload_id").distinct()
            checked = persisted.join(rejected, "upload_id", "left_anti")
        _write_batch(checked, store, quarantine=on_invalid == "quarantine")
        # From the persisted lines: the landed files needn't be read again for the result.
        ids = day_tables.kept_ids(persisted.select("upload_id").distinct())
        written = sinks.read_bronze(spark, store.bronze).join(ids, "upload_id", "left_semi")
        return written.select(*BRONZE_COLUMNS)
    finally:
        persisted.unpersist()


def ingest_upload(lines: DataFrame, upload_id: int, store: TripStore, on_invalid: str = "fail") -> DataFrame:
    """Ingest one landed upload.

    Validates all its lines first.  In ``'fail'`` mode a single invalid line
    raises :class:`InvalidUploadError` and nothing is written.  Otherwise the
    upload's rows replace its older ones in bronze (a retry adds nothing), its
    similar-trip counts those in silver, and so on for the other tables of
    ``store``.  The input lines are never removed.
    """
    batch = lines.filter(F.col("upload_id") == F.lit(upload_id))
    checked = _checked(batch)
    try:
        if on_invalid == "fail" and checked.filter(~F.col("valid")).limit(1).count() > 0:
            raise InvalidUploadError(f"upload {upload_id} has invalid lines; nothing was written")
        _write_batch(checked, store, quarantine=on_invalid == "quarantine")
        spark = lines.sparkSession
        return sinks.read_bronze(spark, store.bronze).filter(F.col("upload_id") == F.lit(upload_id))
    finally:
        checked.unpersist()


def ingest_lines(lines: DataFrame, uploads: DataFrame, store: TripStore, on_invalid: str = "quarantine", sep: str = ";") -> DataFrame:
    """Ingest the lines of landed files, as :func:`landing.with_file_columns` gives them.

    ``uploads`` maps ``file_name`` to ``upload_id``.  Returns the bronze rows as stored.
    """
    bound, rejected = landing.bind_lines(lines, uploads, sep, reject=store.rejected is not None)
    if store.rejected:
        files = lines.select("file_name").distinct().join(uploads.select("file_name", "upload_id"), "file_name")
        day_tables.replace_uploads(rejected, store.rejected, day_tables.with_days(files, store.uploads))
    return ingest_batch(bound, store, on_invalid)


def ingest_files(spark: SparkSession, path: str, uploads: DataFrame, store: TripStore,
                 on_invalid: str = "fail", sep: str = ";") -> DataFrame:
    """Ingest landed files of any column layout straight from ``path`` (a file or a folder of files).

    Each file is read with its fields bound by its own header and tied to its
    upload through ``uploads.file_name``; then it is ingested as
    :func:`ingest_batch` does.  The files are never removed.
    """
    return ingest_lines(landing.read_lines(spark, path), uploads, store, on_invalid, sep)


def backfill(lines: DataFrame, store: TripStore) -> DataFrame:
    """Ingest every landed upload, quarantining bad lines; return the whole bronze table.

    Uploads that already have stored rows (a stopped earlier run) get their
    rows replaced, never added to.  Running it again gives the same table.
    """
    ingest_batch(lines, store, on_invalid="quarantine")
    return sinks.read_bronze(lines.sparkSession, store.bronze)


def repair_partial_uploads(lines: DataFrame, store: TripStore) -> DataFrame:
    """Re-ingest the uploads that are in both bronze and the landing folder.

    Returns those uploads' bronze rows after the repair.
    """
    spark = lines.sparkSession
    stored_ids = day_tables.kept_ids(sinks.read_bronze(spark, store.bronze).select("upload_id").distinct())
    partial = lines.join(stored_ids, "upload_id", "left_semi")
    return ingest_batch(partial, store, on_invalid="quarantine")


def rebuild_silver(trips: DataFrame, silver_path: str) -> DataFrame:
    """Recount per-upload silver from bronze, replacing those uploads' partitions."""
    sinks.replace_upload_partitions(reports.similar_trips(trips, per_upload=True), silver_path)
    return sinks.read_silver(trips.sparkSession, silver_path)


def append_silver(lines: DataFrame, silver_path: str, uploads: DataFrame | None = None) -> DataFrame:
    """Append each landed upload's similar-trip counts to the silver table."""
    day_tables.append_rows(reports.similar_trips(to_bronze(lines), per_upload=True), silver_path, uploads)
    return sinks.read_silver(lines.sparkSession, silver_path)


def append_bronze(lines: DataFrame, bronze_path: str, uploads: DataFrame | None = None) -> DataFrame:
    """Append the valid lines of every landed upload to bronze, without deduplication."""
    day_tables.append_rows(to_bronze(lines), bronze_path, uploads)
    return sinks.read_bronze(lines.sparkSession, bronze_path)


def refresh_reports(lines: DataFrame, calendar: DataFrame, store: TripStore) -> DataFrame:
    """Ingest all landed uploads, then the weekly average per region over all stored trips.

    With daily counts in ``store``, the report reads these alone.
    """
    bronze = backfill(lines, store)
    if store.daily_counts:
        return weekly_average_from_counts(sinks.read_daily_counts(lines.sparkSession, store.daily_counts), calendar)
    return weeks.weekly_average(weeks.weekly_counts(bronze, calendar, ["region"]), ["region"])


def weekly_average_from_counts(counts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Weekly average per region from the stored daily counts, without reading a trip."""
    daily = counts.groupBy("region", "trip_date").agg(F.sum("trips").alias("n"))
    return weeks.weekly_average(weeks.weekly_counts_of_days(daily, calendar), ["region"])


# -- uploads that overlap ------------------------------------------------------------

def new_lines(lines: DataFrame, uploads: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """The lines that each upload adds to those before it: ``upload_id`` and the five fields.

    An upload adds a line as many times as it holds it beyond the most that any earlier
    upload holds.  Uploads follow their arrival; those that ``uploads`` lacks come last.
    ``earlier`` has counts of former runs, as :func:`line_counts` gives them.
    """
    counts = line_counts(lines, uploads).withColumn("given", F.lit(True))
    if earlier is not None:
        known = earlier.join(lines.select("upload_id").distinct(), "upload_id", "left_anti")
        counts = counts.unionByName(known.withColumn("given", F.lit(False)))
    before = Window.partitionBy(*RAW_FIELDS).orderBy(F.asc_nulls_last("uploaded_at"), "upload_id").rowsBetween(Window.unboundedPreceding, -1)
    added = F.col("copies") - F.coalesce(F.max("copies").over(before), F.lit(0))
    return (counts.withColumn("added", added).filter("given and added > 0")
            .select("upload_id", *RAW_FIELDS, F.explode(F.sequence(F.lit(1), F.col("added").cast("int"))).alias("line_no")))


def line_counts(lines: DataFrame, uploads: DataFrame) -> DataFrame:
    """How often each upload holds each line, with the upload's arrival."""
    arrivals = uploads.groupBy("upload_id").agg(F.min("uploaded_at").alias("uploaded_at"))
    return lines.groupBy("upload_id", *RAW_FIELDS).agg(F.count("*").alias("copies")).join(arrivals, "upload_id", "left")


def ingest_new_lines(lines: DataFrame, uploads: DataFrame, store: TripStore, counts_path: str) -> DataFrame:
    """Ingest uploads that overlap, so that each trip is stored once; return their rows in bronze.

    The counts of all valid lines stay at ``counts_path``, and later runs compare with them.
    Runs follow the uploads' arrival.  A retry gives the same rows again.  Invalid lines go
    to quarantine.
    """
    spark, checked = lines.sparkSession, _checked(lines)
    try:
        ids = day_tables.kept_ids(day_tables.with_days(lines, store.uploads))
        valid = checked.filter("valid").select("upload_id", *RAW_FIELDS)
        earlier = spark.read.parquet(counts_path).drop(day_tables.DAY) if day_tables.path_exists(spark, counts_path) else None
        rows = to_bronze(new_lines(valid, uploads, earlier))
        day_tables.replace_uploads(_quarantine_rows(checked), store.quarantine, ids)
        day_tables.replace_uploads(rows, store.bronze, ids)
        # Last, so that a run that stops before has changed nothing that its retry compares with.
        day_tables.replace_uploads(line_counts(valid, uploads), counts_path, ids)
        return sinks.read_bronze(spark, store.bronze).join(ids.select("upload_id"), "upload_id", "left_semi").select(*BRONZE_COLUMNS)
    finally:
        checked.unpersist()


# -- merging into a totals table ----------------------------------------------------

def merge_silver_batch(spark: SparkSession, totals_path: str, lines: DataFrame,
                       upload_ids: list[int] | None = None) -> DataFrame:
    """Add landed uploads' similar-trip counts to the silver totals table, each upload once.

    ``lines`` are raw landed lines; ``upload_ids`` restricts the merge to those
    uploads (default: every upload in ``lines``).  Uploads already recorded in
    ``<totals>_merged`` are skipped, so repeating a merge adds nothing.  The
    totals table keeps versions ``<totals>/version=<n>``: a merge records its
    uploads under a new version number, then writes that version, the full outer
    join of the current totals with the new counts.  Readers take the highest
    complete version, and uploads count as merged only if their version is
    complete, so a merge that stopped half-way can be repeated.
    """
    merged_log = f"{totals_path.rstrip('/')}_merged"
    batch = lines if upload_ids is None else lines.filter(F.col("upload_id").isin(list(upload_ids)))
    if day_tables.path_exists(spark, merged_log):
        merged_before = spark.read.parquet(merged_log).filter(F.col("version").isin(_versions(spark, totals_path, complete=True)))
        batch = batch.join(merged_before, "upload_id", "left_anti")
    new_uploads = batch.select("upload_id").distinct()
    if new_uploads.limit(1).count() == 0:
        return read_totals(spark, totals_path)
    current = read_totals(spark, totals_path)
    version = max(_versions(spark, totals_path)) + 1
    counts = reports.similar_trips(to_bronze(batch)).withColumnRenamed("number_of_trips", "_add")
    keys = reports.SILVER_KEYS
    merged = current.join(counts, keys, "full_outer").select(
        *keys,
        (F.coalesce("number_of_trips", F.lit(0)) + F.coalesce("_add", F.lit(0))).alias("number_of_trips"),
    )
    new_uploads.withColumn("version", F.lit(version)).write.mode("append").parquet(merged_log)
    merged.write.mode("errorifexists").parquet(f"{totals_path.rstrip('/')}/version={version}")
    return read_totals(spark, totals_path)


def write_totals(totals: DataFrame, totals_path: str) -> None:
    """Start a totals table at version 0."""
    totals.select(*reports.SILVER_KEYS, "number_of_trips").write.mode("errorifexists").parquet(
        f"{totals_path.rstrip('/')}/version=0"
    )


def _versions(spark: SparkSession, totals_path: str, complete: bool = False) -> list[int]:
    """The version numbers of a totals table, or those of the complete ones."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{totals_path.rstrip('/')}/version=*" + "/_SUCCESS" * complete)
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
    folders = [f.getPath().getParent() if complete else f.getPath() for f in found]
    return [int(folder.getName().removeprefix("version=")) for folder in folders]


def read_totals(spark: SparkSession, totals_path: str) -> DataFrame:
    """The newest complete version of a silver totals table."""
    version = max(_versions(spark, totals_path, complete=True))
    return spark.read.parquet(f"{totals_path.rstrip('/')}/version={version}").select(*reports.SILVER_KEYS, "number_of_trips")


# -- jobs over a folder of tables -------------------------------------------------

def ingest_landed_uploads(spark: SparkSession, folder: str, on_invalid: str = "fail") -> DataFrame:
    """Ingest every landed upload into fresh tables, each upload judged on its own.

    In ``'fail'`` mode an upload with any invalid line is rejected as a whole
    (none of its rows is written); the others are written to bronze, silver
    and snapshots.  Returns the bronze rows written.
    """
    tables = TripTables(spark, folder)
    store = TripStore.new(spark, tables.uploads(), snapshots=scratch_path(spark, "snapshots"))
    return ingest_batch(tables.lines(), store, on_invalid)


def write_landed_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """A Parquet snapshot of every landed upload's valid lines, one per upload, read back.

    The snapshots go to a fresh location; writing fails if it already exists.
    """
    rows = to_bronze(TripTables(spark, folder).lines())
    return sinks.write_snapshot(rows, scratch_path(spark, "snapshots") + "/uploads", per_upload=True)


def rebuild_silver_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per-upload silver recounted from the stored trips into a fresh silver table."""
    return rebuild_silver(TripTables(spark, folder).bronze(), scratch_path(spark, "silver"))


def append_silver_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per-upload similar-trip counts of every landed upload, appended to an empty silver table."""
    tables = TripTables(spark, folder)
    return append_silver(tables.lines(), scratch_path(spark, "silver"), tables.uploads())


def ingest_new_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The trips of all landed uploads, each counted once however often its line was sent again."""
    tables = TripTables(spark, folder)
    uploads = tables.uploads()
    return ingest_new_lines(tables.lines(), uploads, TripStore.new(spark, uploads), scratch_path(spark, "line-counts") + "/counts")


# -- cross-check statements ----------------------------------------------------------

_BRONZE_COLS = ("region, datasource, origin_latitude, origin_longitude, destiny_latitude, destiny_longitude, "
                "trip_datetime, period_of_day, upload_id")
_SNAPPED_KEYS = ", ".join(
    [f"{snap_sql(c)} as {c}" for c in ["origin_latitude", "origin_longitude", "destiny_latitude", "destiny_longitude"]]
)

INGEST_UPLOAD_SQL = f"""
select {_BRONZE_COLS} from ({LANDED_BRONZE_SQL})
where upload_id not in (select upload_id from trip_lines where not {VALID_LINE_SQL})
"""

WRITE_BRONZE_SNAPSHOT_SQL = f"""
select {_BRONZE_COLS} from ({LANDED_BRONZE_SQL})
"""

REBUILD_SILVER_SQL = f"""
select upload_id, region, {_SNAPPED_KEYS}, period_of_day, count(*) as number_of_trips
from trips_bronze group by all
"""

APPEND_SILVER_SQL = f"""
select upload_id, region, {_SNAPPED_KEYS}, period_of_day, count(*) as number_of_trips
from ({LANDED_BRONZE_SQL}) group by all
"""

INGEST_NEW_TRIPS_SQL = f"""
with t as (select * from (select *, row_number() over (partition by upload_id, region, origin_coord, destination_coord, datetime, datasource) as copy
                          from trip_lines where {VALID_LINE_SQL})
           left join (select upload_id, min(uploaded_at) as uploaded_at from uploads group by 1) using (upload_id)
           qualify row_number() over (partition by region, origin_coord, destination_coord, datetime, datasource, copy
                                      order by uploaded_at nulls last, upload_id) = 1)
select {_BRONZE_COLS} from ({LANDED_BRONZE_SQL}) join (select upload_id, line_no from t) using (upload_id, line_no)
"""
