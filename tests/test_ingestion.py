"""Ingestion writes: validation before writing, idempotent retries, snapshots and JDBC.

Lines are made up for the tests.
"""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tripgrid.plans import ingestion
from tripgrid.sources import sinks

GOOD = ("Velmaria", "POINT (14.55 50.05)", "POINT (9.8 53.5)", "06/05/2018 00:00", "cheap_mobile")


def lines(spark, rows):
    return spark.createDataFrame(
        rows, "upload_id bigint, line_no int, region string, origin_coord string, destination_coord string, "
              "datetime string, datasource string")


def store():
    root = tempfile.mkdtemp(prefix="tripgrid-test-")
    return ingestion.TripStore(bronze=f"{root}/bronze", silver=f"{root}/silver",
                               quarantine=f"{root}/quarantine", snapshots=f"{root}/snapshots")


def test_fail_mode_writes_nothing_for_an_invalid_upload(spark):
    s = store()
    df = lines(spark, [(1, 1, *GOOD), (1, 2, None, *GOOD[1:])])
    with pytest.raises(ingestion.InvalidUploadError):
        ingestion.ingest_upload(df, 1, s, on_invalid="fail")
    import os
    assert not os.path.exists(s.bronze) and not os.path.exists(s.silver)


def test_quarantine_mode_and_retry_leave_one_copy(spark):
    s = store()
    df = lines(spark, [(1, 1, *GOOD), (1, 2, *GOOD), (1, 3, None, *GOOD[1:]), (2, 1, *GOOD)])
    first = ingestion.ingest_upload(df, 1, s, on_invalid="quarantine").count()
    again = ingestion.ingest_upload(df, 1, s, on_invalid="quarantine").count()
    ingestion.ingest_upload(df, 2, s, on_invalid="quarantine")
    assert first == again == 2
    assert sinks.read_bronze(spark, s.bronze).count() == 3
    silver = sinks.read_silver(spark, s.silver)
    assert silver.agg(F.sum("number_of_trips")).first()[0] == 3
    assert {r.upload_id: r.number_of_trips for r in silver.collect()} == {1: 2, 2: 1}
    q = sinks.read_quarantine(spark, s.quarantine).collect()
    assert [(r.line_no, list(r.reasons)) for r in q] == [(3, ["region"])]


def test_silver_sums_to_bronze_and_batches_add_up(spark):
    s = store()
    rows = [(u, i, *GOOD) for u in (1, 2) for i in range(1, 4)]
    bronze = ingestion.backfill(lines(spark, rows), s)
    silver = sinks.read_silver(spark, s.silver)
    assert bronze.count() == silver.agg(F.sum("number_of_trips")).first()[0] == 6
    # A second run replaces rather than adds.
    assert ingestion.backfill(lines(spark, rows), s).count() == 6


def test_snapshot_refuses_to_overwrite(spark):
    target = tempfile.mkdtemp(prefix="tripgrid-test-") + "/snap"
    trips = ingestion.to_bronze(lines(spark, [(1, 1, *GOOD)]))
    assert sinks.write_snapshot(trips, target).count() == 1
    with pytest.raises(Exception):
        sinks.write_snapshot(trips, target)
    assert spark.read.parquet(target).count() == 1


def test_merge_adds_once_per_upload(spark):
    path = tempfile.mkdtemp(prefix="tripgrid-test-") + "/totals"
    df = lines(spark, [(1, 1, *GOOD), (1, 2, *GOOD)])
    seed = ingestion.to_bronze(df)
    ingestion.write_totals(ingestion.reports.similar_trips(seed), path)
    once = ingestion.merge_silver_batch(spark, path, df, [1]).collect()
    twice = ingestion.merge_silver_batch(spark, path, df).collect()
    assert [r.number_of_trips for r in once] == [4] and once == twice


def test_jdbc_append_and_parallel_scan_keep_every_value(spark):
    url = f"jdbc:derby:memory:tripgrid{abs(hash(tempfile.mkdtemp()))};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    rows = [("A ", "x", 50.099998474121094, 14.5, 53.5, 9.8, dt.datetime(2020, 3, 29, 2, 30), "Dawn", 10 + i)
            for i in range(20)]
    bronze = spark.createDataFrame(rows, sinks.BRONZE_SCHEMA)
    sinks.append_jdbc(bronze, url, "TRIPS_BRONZE", props, sinks.BRONZE_JDBC_TYPES)
    sinks.append_jdbc(bronze.limit(1), url, "TRIPS_BRONZE", props, max_connections=1)
    back = sinks.read_bronze_jdbc(spark, url, "TRIPS_BRONZE", props, num_partitions=4)
    assert back.rdd.getNumPartitions() == 4
    got = sorted(tuple(r) for r in back.collect())
    expected = sorted([tuple(r) for r in bronze.collect()] + [tuple(bronze.first())])
    assert got == expected
