"""Faults that once went unnoticed: lost uploads, repeated merges, near-valid times, silent regions."""

import datetime as dt
import os
import subprocess
import sys
import tempfile

import pytest
from pyspark.sql import functions as F

from tripgrid.functions.times import parse_trip_time
from tripgrid.plans import ingestion, stored_reports
from tripgrid.sources import sinks
from tripgrid.sources.landing import attach_upload_ids

FIELDS = "upload_id bigint, line_no int, region string, origin_coord string, destination_coord string, datetime string, datasource string"
# A made-up trip.
LINE = ("Norvale", "POINT (3 61)", "POINT (4 62)", "14/03/2024 07:45", "city_cab")


def test_a_time_followed_by_a_line_break_is_invalid(spark):
    rows = spark.createDataFrame([("02/11/2023 18:20\n",), ("02/11/2023 18:20",)], "t string")
    assert [r[0] for r in rows.select(parse_trip_time(F.col("t"))).collect()] == [None, dt.datetime(2023, 11, 2, 18, 20)]


def test_a_file_of_an_unknown_upload_fails(spark):
    lines = spark.createDataFrame([("new.csv", 1, *LINE)], FIELDS.replace("upload_id bigint", "file_name string"))
    uploads = spark.createDataFrame([("old.csv", 1)], "file_name string, upload_id bigint")
    with pytest.raises(Exception, match="not in uploads: new.csv"):
        attach_upload_ids(lines, uploads).collect()


def test_a_merge_that_stopped_between_its_writes_can_be_repeated(spark):
    path = tempfile.mkdtemp(prefix="tripgrid-test-") + "/totals"
    lines = spark.createDataFrame([(1, 1, *LINE), (1, 2, *LINE)], FIELDS)
    empty = ingestion.reports.similar_trips(ingestion.to_bronze(lines.limit(0)))
    ingestion.write_totals(empty, path)
    # The state after a stop: the upload is logged, its totals are half written.
    spark.createDataFrame([(1, 1)], "upload_id bigint, version int").write.parquet(f"{path}_merged")
    os.makedirs(f"{path}/version=1/_temporary")
    for _ in range(2):
        assert [r["number_of_trips"] for r in ingestion.merge_silver_batch(spark, path, lines).collect()] == [2]


def test_a_new_ingest_replaces_all_older_rows_of_an_upload(spark):
    root = tempfile.mkdtemp(prefix="tripgrid-test-")
    store = ingestion.TripStore(f"{root}/bronze", f"{root}/silver", f"{root}/quarantine")
    bad = (*LINE[:3], "no time", LINE[4])

    def stored():
        tables = sinks.read_bronze(spark, store.bronze), sinks.read_silver(spark, store.silver), sinks.read_quarantine(spark, store.quarantine)
        return [sorted(r["upload_id"] for r in table.collect()) for table in tables]

    ingest = lambda *lines: ingestion.backfill(spark.createDataFrame(lines, FIELDS), store).count()
    assert ingest((1, 1, *LINE), (2, 1, *bad), (3, 1, *LINE), (3, 2, *bad)) == 2
    assert stored() == [[1, 3], [1, 3], [2, 3]]
    # The first upload turns invalid, the second is corrected, the third stays away.
    assert ingest((1, 1, *bad), (2, 1, *LINE)) == 2
    assert stored() == [[2, 3], [2, 3], [1, 3]]
    assert ingest((1, 1, *LINE)) == 3
    assert stored() == [[1, 2, 3], [1, 2, 3], [3]]


def test_datasource_reports_match_exact_text(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    trips = spark.read.parquet(f"{folder}/trips_bronze.parquet").select("region", "datasource").collect()
    expected = [r["region"] for r in trips if r["datasource"] == "swift_ride"]
    assert expected and any(r["datasource"] != "swift_ride" and r["datasource"].strip().lower() == "swift_ride" for r in trips)
    assert stored_reports.trips_of_datasource(spark, folder, datasource="swift_ride").count() == len(expected)
    regions = stored_reports.regions_for_datasource(spark, folder, datasource="swift_ride").collect()
    assert sorted(r["region"] for r in regions) == sorted(set(expected))


def test_the_command_line_runs_on_a_plain_installation():
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    run = subprocess.run([sys.executable, "-m", "tripgrid", "landed_lines.duplicate_uploads", folder, "--master", "local[2]"],
                         cwd=os.path.dirname(os.path.dirname(os.path.abspath(__file__))), capture_output=True, text=True, timeout=300)
    assert run.returncode == 0, run.stderr[-2000:]
