"""Compacted tables, silver totals and feed files with further columns."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from tripgrid.plans import ingestion, upkeep
from tripgrid.sources import sinks
from tripgrid.sources.tables import TripTables
from tests.helpers import data_dir


def _rows(table):
    return sorted(map(str, table.collect()))


def test_compaction_keeps_rows_and_lets_one_upload_be_replaced(spark):
    tables = TripTables(spark, data_dir("sf0.001"))
    trips, path = tables.bronze(), tempfile.mkdtemp(prefix="tripgrid-test-") + "/days"
    table = upkeep.compact_uploads(trips, tables.uploads(), path)
    assert _rows(table.select(trips.columns)) == _rows(trips)
    assert len([f for f in os.listdir(path) if f.startswith("arrival_date=")]) == table.select("arrival_date").distinct().count()

    # An upload that shares its day, if there is one.
    day = table.groupBy("arrival_date").agg(F.count_distinct("upload_id").alias("n"), F.min("upload_id").alias("upload_id")).orderBy(F.desc("n")).first()
    own = F.col("upload_id") == day["upload_id"]
    new = trips.filter(own).limit(1).withColumn("region", F.lit("Norvale"))
    expected = _rows(trips.filter(~own).unionByName(new))
    for _ in range(2):
        upkeep.replace_compacted_upload(new, day["upload_id"], path)
        assert _rows(spark.read.schema(table.schema).parquet(path).select(trips.columns)) == expected


def test_totals_from_stored_counts_equal_a_recount(spark):
    trips, root = TripTables(spark, data_dir("sf0.001")).bronze(), tempfile.mkdtemp(prefix="tripgrid-test-")
    ingestion.rebuild_silver(trips, f"{root}/silver")
    for _ in range(2):
        totals = upkeep.silver_totals(spark, f"{root}/silver", f"{root}/totals")
        assert _rows(totals) == _rows(ingestion.reports.similar_trips(trips).select(totals.columns))


def test_feed_files_bind_by_header_name(spark):
    # Made-up files: further columns, quotes, a line that stops early, an empty line, a header without a datasource.
    files = {
        1: ["fare;datetime;origin_coord;note;region;destination_coord;datasource",
            '7;14/03/2024 07:45;POINT (3 61);"a;b";Norvale;POINT (4 62);city_cab', "", "7;14/03/2024 07:45;POINT (3 61);;Norvale"],
        2: ["region;origin_coord;destination_coord;datetime", "Norvale;POINT (3 61);POINT (4 62);14/03/2024 07:45"],
    }
    table = spark.createDataFrame([(u, i, line) for u, lines in files.items() for i, line in enumerate(lines, 1)], "upload_id bigint, line_no int, line string")
    root = tempfile.mkdtemp(prefix="tripgrid-test-")
    store = ingestion.TripStore(f"{root}/bronze", f"{root}/silver", f"{root}/quarantine")
    for _ in range(2):
        trips = upkeep.ingest_feed(table, store, f"{root}/rejected").collect()
        assert [(t["upload_id"], t["line_no"], t["region"], t["datasource"], t["origin_longitude"], t["trip_datetime"]) for t in trips] == [
            (1, 2, "Norvale", "city_cab", 3.0, dt.datetime(2024, 3, 14, 7, 45))]
        assert sinks.read_bronze(spark, store.bronze).count() == 1
        assert [(r["line_no"], sorted(r["reasons"])) for r in sinks.read_quarantine(spark, store.quarantine).collect()] == [
            (4, ["datasource", "destination_coord"])]
        assert [(r["upload_id"], r["missing_fields"]) for r in spark.read.parquet(f"{root}/rejected").collect()] == [(2, ["datasource"])]
