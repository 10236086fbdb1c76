"""Properties and tie rules, on generated and hand-built rows (all made up for the tests)."""

import datetime as dt
import decimal
import os
import tempfile

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from tests.helpers import data_dir
from tripgrid.operators import reports, spatial, weeks
from tripgrid.operators.lines import rejected_lines, snap_points, split_lines, valid_trips
from tripgrid.plans import ingestion
from tripgrid.sources import sinks
from tripgrid.sources.tables import TripTables


def bronze(spark, rows):
    return spark.createDataFrame(rows, sinks.BRONZE_SCHEMA)


def test_corner_order_never_changes_the_box_report(spark):
    tables = TripTables(spark, data_dir("sf0.01"))
    trips, cal = tables.bronze(), tables.calendar()
    lat1, lon1, lat2, lon2 = 37.0, 8.36, 38.2, 10.04
    results = set()
    for corners in [(lat1, lon1, lat2, lon2), (lat2, lon2, lat1, lon1), (lat1, lon2, lat2, lon1)]:
        results.add(weeks.weekly_average(weeks.weekly_counts(spatial.filter_box(trips, *corners), cal)).first()[0])
    assert len(results) == 1 and None not in results


def test_valid_and_rejected_lines_partition_the_input(spark):
    lines = TripTables(spark, data_dir("odd")).lines()
    valid = valid_trips(lines).select("upload_id", "line_no")
    rejected = rejected_lines(lines).select("upload_id", "line_no")
    assert valid.count() + rejected.count() == lines.count()
    assert valid.join(rejected, ["upload_id", "line_no"]).count() == 0
    trips, bad = split_lines(lines)
    assert trips.count() == valid.count() and bad.count() == rejected.count()


def test_top_regions_and_latest_trip_break_ties(spark):
    t = dt.datetime(2024, 1, 1, 10, 0)
    rows = [(r, s, 1.0, 1.0, 1.0, 1.0, t, "Morning", 1) for r in ("C", "B", "A") for s in ("y", "x")]
    df = bronze(spark, rows)
    assert [r.region for r in reports.top_regions(df, 2).orderBy("rank").collect()] == ["A", "B"]
    got = {r.region: r.latest_datasource for r in reports.latest_datasource_in_top_regions(df, 2).collect()}
    assert got == {"A": "x", "B": "x"}


def test_regions_differing_in_case_are_separate(spark):
    t = dt.datetime(2024, 1, 1, 10, 0)
    df = bronze(spark, [("a", "s", 1.0, 1.0, 1.0, 1.0, t, "Morning", 1), ("A", "s", 1.0, 1.0, 1.0, 1.0, t, "Morning", 1),
                        ("A ", "s", 1.0, 1.0, 1.0, 1.0, t, "Morning", 1)])
    assert sorted(r.region for r in reports.distinct_regions(df).collect()) == ["A", "A ", "a"]


def test_one_file_under_two_upload_ids_counts_twice_and_retries_add_nothing(spark):
    root = tempfile.mkdtemp(prefix="tripgrid-test-")
    store = ingestion.TripStore(bronze=f"{root}/b", silver=f"{root}/s", quarantine=f"{root}/q")
    line = ("R", "POINT (1 2)", "POINT (3 4)", "01/01/2024 10:00", "s")
    lines = spark.createDataFrame(
        [(u, i, *line) for u in (1, 2) for i in (1, 2)],
        "upload_id bigint, line_no int, region string, origin_coord string, destination_coord string, "
        "datetime string, datasource string")
    for upload in (1, 2, 2):
        ingestion.ingest_upload(lines, upload, store)
    totals = reports.similar_trips(sinks.read_bronze(spark, store.bronze)).collect()
    assert [r.number_of_trips for r in totals] == [4]
    assert sinks.read_silver(spark, store.silver).agg(F.sum("number_of_trips")).first()[0] == 4


def test_ingest_files_reads_a_landed_file_and_keeps_it(spark):
    root = tempfile.mkdtemp(prefix="tripgrid-test-")
    landing = os.path.join(root, "csv")
    os.makedirs(landing)
    path = os.path.join(landing, "trips_2024_01_01.csv")
    with open(path, "w") as f:
        f.write("datasource;region;origin_coord;destination_coord;datetime\n")
        f.write("hill_bus;Eskby;POINT (5.31 60.39);POINT (5.22 60.29);02/11/2023 18:20\n")
    uploads = spark.createDataFrame([(9, "trips_2024_01_01.csv")], "upload_id bigint, file_name string")
    store = ingestion.TripStore(bronze=f"{root}/b", silver=f"{root}/s", quarantine=f"{root}/q")
    rows = ingestion.ingest_files(spark, landing, uploads, store).collect()
    assert [(r.region, r.datasource, r.origin_longitude, r.upload_id) for r in rows] == [("Eskby", "hill_bus", 5.3, 9)]
    assert os.path.exists(path)


numbers = st.decimals(min_value=-180, max_value=180, places=6, allow_nan=False, allow_infinity=False)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(numbers, numbers), min_size=1, max_size=20))
def test_snapping_matches_decimal_rounding_of_the_written_text(spark, pairs):
    texts = [f"POINT ({lon} {lat})" for lon, lat in pairs]
    df = spark.createDataFrame(
        [(1, i, "R", t, t, "01/01/2024 10:00", "s") for i, t in enumerate(texts)],
        "upload_id bigint, line_no int, region string, origin_coord string, destination_coord string, "
        "datetime string, datasource string")
    got = {r.line_no: (r.origin_latitude, r.origin_longitude) for r in snap_points(df).collect()}

    def expect(x):
        return float(decimal.Decimal(x).quantize(decimal.Decimal("0.1"), rounding=decimal.ROUND_HALF_UP)) + 0.0

    for i, (lon, lat) in enumerate(pairs):
        assert got[i] == (expect(lat), expect(lon))
