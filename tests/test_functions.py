"""Parsing, snapping, time and validation rules on small hand-built rows.

All rows here are made up for the tests, including the malformed ones.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripgrid.functions.points import point_is_valid, point_latitude, point_longitude, snap, snapped_point
from tripgrid.functions.times import parse_trip_time, period_of_day
from tripgrid.operators.lines import quarantine_summary, to_bronze, validate_lines


def one_column(spark, values, name="t"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


@pytest.mark.parametrize("text,lon,lat", [
    ("POINT (21.053418267 52.229107734)", 21.053418267, 52.229107734),
    ("POINT (-70.66 -33.44)", -70.66, -33.44),
    ("POINT (+1.5e-3 2.)", 0.0015, 2.0),
    ("POINT (.5 1)", 0.5, 1.0),
])
def test_valid_points_parse_longitude_first(spark, text, lon, lat):
    row = one_column(spark, [text]).select(point_longitude(F.col("t")), point_latitude(F.col("t"))).first()
    assert row[0] == pytest.approx(lon) and row[1] == pytest.approx(lat)


@pytest.mark.parametrize("text", [
    "POINT(1 2)", "point (1 2)", "POINT (1  2)", "POINT (1)", "POINT (NaN 1)", "POINT (n/a n/a)",
    "", None, "POINT (1 2) ", " POINT (1 2)", "POINT (Infinity 1)", "POINT (1e999 1)",
])
def test_malformed_points_are_null(spark, text):
    row = one_column(spark, [text]).select(
        point_longitude(F.col("t")), point_latitude(F.col("t")), point_is_valid(F.col("t"))
    ).first()
    assert row[0] is None and row[1] is None and row[2] is False


@pytest.mark.parametrize("text,expected", [
    ("20.05", 20.1), ("20.24999999", 20.2), ("-20.25", -20.3), ("14.55", 14.6), ("-70.66", -70.7),
    ("-0.04", 0.0), ("50.1", 50.1), ("14.5499999999999999", 14.5),
])
def test_snapping_uses_the_written_digits(spark, text, expected):
    df = one_column(spark, [f"POINT ({text} {text})"])
    lat, lon = snapped_point(F.col("t"))
    got = df.select(lat, lon).first()
    assert got[0] == expected and got[1] == expected
    assert str(got[0]) != "-0.0"


def test_stored_float_artefacts_snap_to_the_same_cell(spark):
    df = spark.createDataFrame([(50.099998474121094,), (50.1,), (-0.04,)], "x double")
    assert [r[0] for r in df.select(snap(F.col("x"))).collect()] == [50.1, 50.1, 0.0]


@pytest.mark.parametrize("text,expected", [
    ("02/11/2023 18:20", dt.datetime(2023, 11, 2, 18, 20)),
    ("29/03/2020 02:30", dt.datetime(2020, 3, 29, 2, 30)),
    ("29/02/2024 23:59", dt.datetime(2024, 2, 29, 23, 59)),
    ("30/02/2024 10:00", None), ("31/02/2020 09:03", None), ("3/2/2024 9:03", None),
    ("03/02/2020 09:03:11", None), ("2024-02-03 09:03", None), ("", None), (None, None),
    ("01/01/2024 24:00", None), ("01/01/2024 10:60", None),
])
def test_trip_time_parsing(spark, text, expected):
    assert one_column(spark, [text]).select(parse_trip_time(F.col("t"))).first()[0] == expected


def test_trip_time_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Prague")
    try:
        got = one_column(spark, ["29/03/2020 02:30"]).select(parse_trip_time(F.col("t"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == dt.datetime(2020, 3, 29, 2, 30)


def test_period_boundaries(spark):
    times = ["00:00", "05:59", "06:00", "11:59", "12:00", "17:59", "18:00", "23:59"]
    df = one_column(spark, [f"01/01/2024 {t}" for t in times] + ["bad"])
    labels = [r[0] for r in df.select(period_of_day(parse_trip_time(F.col("t")))).collect()]
    assert labels == ["Dawn", "Dawn", "Morning", "Morning", "Afternoon", "Afternoon", "Night", "Night", None]


def _lines(spark, rows):
    return spark.createDataFrame(
        rows, "upload_id bigint, line_no int, region string, origin_coord string, destination_coord string, "
              "datetime string, datasource string")


def test_validation_reasons_in_order(spark):
    good = ("POINT (1 2)", "POINT (3 4)", "01/01/2024 10:00")
    rows = [
        (1, 1, "A", *good, "x"),
        (1, 2, None, "POINT(1 2)", good[1], "30/02/2024 10:00", "y" * 101),
        (1, 3, "", good[0], "POINT (1)", good[2], ""),
        (1, 4, " a ", *good, " X "),
        (1, 5, "r" * 100, *good, "x"),
    ]
    got = {r.line_no: (r.valid, list(r.reasons)) for r in validate_lines(_lines(spark, rows)).collect()}
    assert got[1] == (True, [])
    assert got[2] == (False, ["region", "datasource", "origin_coord", "datetime"])
    assert got[3] == (False, ["region", "datasource", "destination_coord"])
    assert got[4] == (True, []) and got[5] == (True, [])


def test_to_bronze_keeps_text_and_repeats(spark):
    line = ("  Velmaria ", "POINT (14.55 -33.44)", "POINT (9.8 53.5)", "06/05/2018 00:00", "Cheap_Mobile ")
    rows = [(7, 1, *line), (7, 2, *line), (7, 3, None, *line[1:])]
    out = to_bronze(_lines(spark, rows)).collect()
    assert len(out) == 2
    r = out[0]
    assert (r.region, r.datasource, r.origin_latitude, r.origin_longitude) == ("  Velmaria ", "Cheap_Mobile ", -33.4, 14.6)
    assert (r.trip_datetime, r.period_of_day, r.upload_id) == (dt.datetime(2018, 5, 6), "Dawn", 7)


def test_quarantine_summary_counts_each_failed_field(spark):
    rows = [(1, 1, None, "x", "POINT (1 2)", "01/01/2024 10:00", "s"), (1, 2, None, "x", "POINT (1 2)", "bad", "s"),
            (2, 1, "A", "POINT (1 2)", "POINT (1 2)", "01/01/2024 10:00", "s")]
    got = {(r.upload_id, r.reason): r.lines for r in quarantine_summary(_lines(spark, rows)).collect()}
    assert got == {(1, "region"): 2, (1, "origin_coord"): 2, (1, "datetime"): 1}
