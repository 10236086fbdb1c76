"""Stored tables with files per arrival day, and the jobs that keep them.  Rows are made up for the tests."""

import datetime as dt
import os
import tempfile
from dataclasses import replace

from pyspark.sql import functions as F

from tests.helpers import data_dir
from tripgrid.operators import reports, weeks
from tripgrid.plans import ingestion, upkeep
from tripgrid.sources import day_tables, sinks
from tripgrid.sources.tables import TripTables

FIELDS = "upload_id bigint, line_no int, region string, origin_coord string, destination_coord string, datetime string, datasource string"
LINE = ("Norvale", "POINT (3 61)", "POINT (4 62)", "14/03/2024 07:45", "city_cab")
BAD = (*LINE[:3], "no time", LINE[4])
ARRIVALS = {1: 1, 2: 1, 3: 2, 4: 3}


def new_store(spark):
    root = tempfile.mkdtemp(prefix="tripgrid-test-")
    uploads = spark.createDataFrame([(u, dt.datetime(2024, 5, day, 12)) for u, day in ARRIVALS.items()], "upload_id bigint, uploaded_at timestamp")
    return ingestion.TripStore(*(f"{root}/{t}" for t in ("bronze", "silver", "quarantine")), daily_counts=f"{root}/days", uploads=uploads)


def files(path):
    return {os.path.join(folder, name) for folder, _, names in os.walk(path) for name in names if name.endswith(".parquet")}


def test_replacing_touches_the_uploads_days_only(spark):
    store = new_store(spark)
    ingest = lambda *rows: ingestion.backfill(spark.createDataFrame(rows, FIELDS), store)
    ingest((1, 1, *LINE), (3, 1, *LINE))
    first = files(store.bronze)
    # A new upload of a stored day adds a file; one sent again has its day rewritten.
    ingest((2, 1, *LINE))
    assert first < files(store.bronze)
    second_day = {f for f in files(store.bronze) if "2024-05-02" in f}
    ingest((1, 1, *LINE), (1, 2, *LINE))
    assert second_day == {f for f in files(store.bronze) if "2024-05-02" in f} and not {f for f in first if "2024-05-01" in f} & files(store.bronze)
    assert sorted(r.upload_id for r in sinks.read_bronze(spark, store.bronze).collect()) == [1, 1, 2, 3]


def test_an_upload_alone_on_its_day_can_lose_all_its_rows(spark):
    store = new_store(spark)
    for line, left in ((LINE, 2), (BAD, 1), (BAD, 1), (LINE, 2)):
        ingestion.backfill(spark.createDataFrame([(3, 1, *line), (4, 1, *LINE)], FIELDS), store)
        # A plain read finds no row without values.
        plain = spark.read.parquet(store.bronze)
        assert plain.count() == left == plain.dropna().count()
        assert spark.read.parquet(store.daily_counts).agg(F.sum("trips")).first()[0] == left


def test_many_uploads_share_few_folders(spark):
    path = tempfile.mkdtemp(prefix="tripgrid-test-") + "/bronze"
    uploads = spark.range(3000).select(F.col("id").alias("upload_id"), F.timestamp_seconds(F.col("id") % 2 * 86400 + 1_700_000_000).alias("uploaded_at"))
    rows = uploads.select("upload_id", F.lit("Norvale").alias("region"))
    day_tables.replace_uploads(rows, path, day_tables.with_days(rows, uploads))
    assert len([f for f in os.listdir(path) if f.startswith("arrival_date=")]) == 2 and len(files(path)) < 20


def test_reports_from_daily_counts_equal_a_recount_after_an_upload_is_sent_again(spark):
    tables, store = TripTables(spark, data_dir("sf0.001")), new_store(spark)
    store = replace(store, uploads=tables.uploads())
    for lines in (tables.lines(), tables.lines().filter("line_no % 2 = 0")):
        report = ingestion.refresh_reports(lines, tables.calendar(), store)
        bronze = sinks.read_bronze(spark, store.bronze)
        expected = weeks.weekly_average(weeks.weekly_counts(bronze, tables.calendar(), ["region"]), ["region"])
        assert sorted(map(tuple, report.collect())) == sorted(map(tuple, expected.collect()))
        assert "bronze" not in str(report.inputFiles())


def test_later_runs_add_only_what_no_earlier_upload_held(spark):
    store, other = new_store(spark), (*LINE[:4], "hill_bus")
    counts = f"{store.bronze}-lines"
    sent = {1: [LINE, LINE, BAD], 2: [LINE, other], 3: [LINE, LINE, LINE], 4: [other]}
    run = lambda *ids: ingestion.ingest_new_lines(spark.createDataFrame([(u, i, *line) for u in ids for i, line in enumerate(sent[u], 1)], FIELDS), store.uploads, store, counts)
    run(1, 2)
    for _ in range(2):
        run(3, 4)
    run(1)  # sent again, after later ones
    assert sorted((r.upload_id, r.datasource) for r in sinks.read_bronze(spark, store.bronze).collect()) == [
        (1, "city_cab"), (1, "city_cab"), (2, "hill_bus"), (3, "city_cab")]
    assert sinks.read_quarantine(spark, store.quarantine).count() == 1


def test_an_erased_datasource_is_gone_from_trips_and_counts(spark):
    store, other = new_store(spark), (*LINE[:4], " City_Cab ")
    rows = [(1, 1, *LINE), (1, 2, *LINE[:4], "hill_bus"), (2, 1, *other), (3, 1, *other), (4, 1, *LINE[:4], "hill_bus")]
    ingestion.backfill(spark.createDataFrame(rows, FIELDS), store)
    for name in ("city_cab", "city_cab", "never seen"):
        upkeep.erase_datasource(spark, store, name)
        bronze = sinks.read_bronze(spark, store.bronze)
        assert sorted((r.upload_id, r.datasource) for r in bronze.collect()) == [(1, "hill_bus"), (4, "hill_bus")]
        assert sorted(map(tuple, sinks.read_silver(spark, store.silver).collect())) == sorted(map(tuple, reports.similar_trips(bronze, per_upload=True).collect()))
        assert sinks.read_daily_counts(spark, store.daily_counts).agg(F.sum("trips")).first()[0] == 2
