"""The landing stream: files are ingested into bronze, silver and quarantine as they land."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from tripgrid.functions.times import epoch_seconds_utc
from tripgrid.operators import reports, weeks
from tripgrid.operators.joins import bounded_broadcast
from tripgrid.plans.ingestion import TripStore, ingest_lines
from tripgrid.schemas import BRONZE_SCHEMA
from tripgrid.session import file_stream_session
from tripgrid.sources import landing
from tripgrid.streaming import totals

# The trip log holds stored trip rows, as bronze does.
TRIP_LOG_SCHEMA = BRONZE_SCHEMA


def landed_files_stream(spark: SparkSession, landing_dir: str,
                        max_files_per_trigger: int | None = None, clean_source: str = "off",
                        archive_dir: str | None = None) -> DataFrame:
    """Streaming DataFrame of every line of newly landed files, with its file.

    ``clean_source`` is ``'off'`` (default: landed files stay), ``'archive'``
    (moved to ``archive_dir`` once processed) or ``'delete'``.
    """
    reader = file_stream_session(spark).readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if clean_source != "off":
        reader = reader.option("cleanSource", clean_source)
        if archive_dir:
            reader = reader.option("sourceArchiveDir", archive_dir)
    return landing.with_file_columns(reader.format("text").load(landing_dir))


def _start(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
           available_now: bool, name: str | None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def append_to_trip_log(trips: DataFrame, log_path: str, batch_id: int) -> None:
    """Add one micro-batch's trips to an append-only log at ``<log>/batch=<id>``.

    A batch directory is written once: when a replayed micro-batch finds its
    directory already committed (``_SUCCESS`` present) it writes nothing, so
    a stream reading the log sees every trip exactly once.  A log belongs to
    one stream checkpoint, whose batch ids it uses.
    """
    target = f"{log_path.rstrip('/')}/batch={batch_id}"
    jvm = trips.sparkSession.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(target, "_SUCCESS")
    fs = marker.getFileSystem(trips.sparkSession.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(marker):
        trips.write.mode("overwrite").parquet(target)


def ingest_landing_stream(spark: SparkSession, landing_dir: str, uploads: DataFrame | Callable[[], DataFrame], store: TripStore,
                          checkpoint: str, available_now: bool = True, max_files_per_trigger: int | None = None,
                          clean_source: str = "off", archive_dir: str | None = None,
                          trip_log: str | None = None) -> StreamingQuery:
    """Start the landing stream into ``store`` (bronze, silver and quarantine).

    Files may have any column layout; each binds its fields by its own header.  A file is
    never split across micro-batches.  Each micro-batch validates its lines, diverts
    invalid ones to quarantine and replaces its uploads in the stored tables, so a retried
    micro-batch writes its uploads exactly once.  With ``trip_log`` the valid
    trips are also appended to an append-only log that downstream streams
    (such as :func:`hourly_window_counts_stream`) read.  ``uploads`` may be a
    function that reads the table anew for every micro-batch, so that a running stream
    knows uploads registered since its start.  A file of an unknown upload fails its
    batch before anything is written.  ``available_now``
    processes what has landed and stops; otherwise the stream polls every 30
    seconds.
    """
    stream = landed_files_stream(spark, landing_dir, max_files_per_trigger=max_files_per_trigger,
                                 clean_source=clean_source, archive_dir=archive_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        known = uploads() if callable(uploads) else uploads
        written = ingest_lines(batch, known, store)
        if trip_log:
            append_to_trip_log(written, trip_log, batch_id)

    return _start(stream, handle, checkpoint, available_now, None)


def trip_log_stream(spark: SparkSession, trip_log: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame of the trips appended to a trip log."""
    reader = file_stream_session(spark).readStream.schema(TRIP_LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(trip_log)


def _keep_totals(aggregated: DataFrame, totals_path: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Run a streaming aggregation in update mode, writing each micro-batch's changed rows."""
    def handle(changed: DataFrame, batch_id: int) -> None:
        totals.write_changes(changed, totals_path, batch_id)

    writer = (aggregated.writeStream.outputMode("update").foreachBatch(handle)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def silver_totals_stream(spark: SparkSession, trip_log: str, totals_path: str, checkpoint: str,
                         available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Silver totals per region, snapped route and period, kept in the stream's state store.

    Each micro-batch emits only the totals it changed, which are upserted into
    the totals table at ``totals_path`` (read it with
    :func:`totals.read_changed_totals`).  The work per micro-batch follows the
    batch, not the size of the totals.
    """
    counts = reports.similar_trips(trip_log_stream(spark, trip_log, max_files_per_trigger))
    return _keep_totals(counts, totals_path, checkpoint, available_now)


def weekly_counts_stream(spark: SparkSession, trip_log: str, calendar: DataFrame, totals_path: str,
                         checkpoint: str, available_now: bool = True,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Trips per region and week number (NULL week for dates outside the calendar).

    Each trip is matched to the calendar expanded to days (a stream-static
    join against a small, size-checked table), then counted in the state store.
    """
    days = bounded_broadcast(weeks.calendar_days(calendar).select("trip_date", weeks.WEEK))
    trips = trip_log_stream(spark, trip_log, max_files_per_trigger).withColumn(
        "trip_date", F.to_date("trip_datetime"))
    counts = trips.join(days, "trip_date", "left").groupBy("region", weeks.WEEK).agg(F.count("*").alias("trips"))
    return _keep_totals(counts, totals_path, checkpoint, available_now)


def latest_datasource_stream(spark: SparkSession, trip_log: str, totals_path: str, checkpoint: str,
                             available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Each region's latest trip time and the smallest datasource at that time.

    One aggregate per region: the datasource of the row that is smallest by
    (negated trip time, datasource), so a late trip with an older time never
    replaces a newer one.
    """
    trips = trip_log_stream(spark, trip_log, max_files_per_trigger)
    order = F.struct((-epoch_seconds_utc(F.col("trip_datetime"))).alias("t"), F.col("datasource").alias("d"))
    latest = trips.groupBy("region").agg(
        F.max("trip_datetime").alias("latest_trip_datetime"),
        F.min_by("datasource", order).alias("latest_datasource"),
    )
    return _keep_totals(latest, totals_path, checkpoint, available_now)


def hourly_window_counts_stream(spark: SparkSession, trip_log: str, totals_path: str, checkpoint: str,
                                watermark: str = "30 days", available_now: bool = True,
                                max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Hourly trips per region over event time, with a watermark.

    The watermark bounds the aggregation state: trips more than ``watermark``
    older than the newest trip seen are left out as too late (Spark compares a
    micro-batch's rows with the watermark reached by the previous
    micro-batch), and windows behind it leave the state store.  The trips left
    out stay in the log; :func:`late_hourly_counts` counts them.
    """
    trips = trip_log_stream(spark, trip_log, max_files_per_trigger)
    ts = F.col("trip_datetime")
    # Watermarks need an instant; the wall-clock time read as UTC is one.
    instant = F.make_timestamp(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts),
                               F.lit(0), F.lit("UTC"))
    counts = (
        trips.withColumn("event_time", instant).withWatermark("event_time", watermark)
        .groupBy("region", F.window("event_time", "1 hour"), F.date_trunc("hour", ts).alias("hour_start"))
        .agg(F.count("*").alias("trips"))
        .select("region", "hour_start", "trips")
    )
    return _keep_totals(counts, totals_path, checkpoint, available_now)


def late_hourly_counts(spark: SparkSession, trip_log: str, totals_path: str) -> DataFrame:
    """``region, hour_start, trips``: the logged trips that came too late for the hourly counts.

    Both tables together count every trip in the log once.  Run it when the counting
    stream has read the whole log; a trip that it hasn't read yet looks late.
    """
    logged = (spark.read.schema(TRIP_LOG_SCHEMA).parquet(trip_log)
              .groupBy("region", F.date_trunc("hour", "trip_datetime").alias("hour_start")).agg(F.count("*").alias("trips")))
    counted = totals.read_changed_totals(spark, totals_path, ["region", "hour_start"])
    # Grouping, unlike a join, keeps trips without a region together.
    return (logged.unionByName(counted.select("region", "hour_start", (-F.col("trips")).alias("trips")))
            .groupBy("region", "hour_start").agg(F.sum("trips").alias("trips")).filter("trips > 0"))


__all__ = [
    "landed_files_stream", "append_to_trip_log", "ingest_landing_stream", "trip_log_stream",
    "silver_totals_stream", "weekly_counts_stream", "latest_datasource_stream", "hourly_window_counts_stream",
    "late_hourly_counts",
]
