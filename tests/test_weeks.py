"""Calendar generation, week attachment and weekly averages on hand-built rows."""

import datetime as dt

from pyspark.sql import functions as F

from tripgrid.operators import weeks

D = dt.date


def trips(spark, stamps, region="A"):
    rows = [(region, dt.datetime.fromisoformat(s)) for s in stamps]
    return spark.createDataFrame(rows, "region string, trip_datetime timestamp_ntz")


def calendar(spark, rows):
    return spark.createDataFrame(rows, "start_date date, end_date date, number_of_the_week int")


def test_generated_calendar_matches_sunday_weeks(spark):
    cal = weeks.week_calendar(spark, D(2018, 1, 1), D(2018, 12, 31)).orderBy("number_of_the_week").collect()
    assert len(cal) == 53
    assert (cal[0].start_date, cal[0].end_date) == (D(2018, 1, 1), D(2018, 1, 6))
    assert (cal[-1].start_date, cal[-1].end_date) == (D(2018, 12, 30), D(2019, 1, 5))
    by_week = {r.number_of_the_week: r for r in cal}
    assert by_week[18].end_date == D(2018, 5, 5) and by_week[19].start_date == D(2018, 5, 6)


def test_saturday_night_and_sunday_morning_fall_in_consecutive_weeks(spark):
    cal = weeks.week_calendar(spark, D(2018, 1, 1), D(2018, 12, 31))
    t = trips(spark, ["2018-05-05 23:59:00", "2018-05-06 00:00:00"])
    got = sorted(r.number_of_the_week for r in weeks.attach_week(t, cal).collect())
    assert got == [18, 19]


def test_gap_gives_null_week_and_overlap_gives_two_rows(spark):
    cal = calendar(spark, [(D(2024, 1, 1), D(2024, 1, 7), 1), (D(2024, 1, 5), D(2024, 1, 11), 2),
                           (D(2024, 1, 20), D(2024, 1, 10), 9)])
    t = trips(spark, ["2024-01-06 12:00:00", "2024-01-15 08:00:00"])
    got = sorted((r.trip_datetime.day, r.number_of_the_week) for r in weeks.attach_week(t, cal).collect())
    assert got == [(6, 1), (6, 2), (15, None)]


def test_weekly_average_truncates_and_skips_empty_weeks(spark):
    cal = calendar(spark, [(D(2024, 1, 1), D(2024, 1, 7), 1), (D(2024, 1, 8), D(2024, 1, 14), 2),
                           (D(2024, 1, 15), D(2024, 1, 21), 3)])
    stamps = ["2024-01-02 10:00:00"] * 3 + ["2024-01-16 10:00:00"] * 4
    t = trips(spark, stamps)
    avg = weeks.weekly_average(weeks.weekly_counts(t, cal)).first()[0]
    assert avg == 3
    outside = trips(spark, stamps + ["2023-06-01 10:00:00"] * 3)
    assert weeks.weekly_average(weeks.weekly_counts(outside, cal)).first()[0] == 5


def test_only_outside_trips_or_no_trips_give_null(spark):
    cal = calendar(spark, [(D(2024, 1, 1), D(2024, 1, 7), 1)])
    only_outside = trips(spark, ["2020-01-01 10:00:00"])
    assert weeks.weekly_average(weeks.weekly_counts(only_outside, cal)).collect()[0][0] is None
    empty = trips(spark, ["2020-01-01 10:00:00"]).filter(F.lit(False))
    assert [r[0] for r in weeks.weekly_average(weeks.weekly_counts(empty, cal)).collect()] == [None]


def test_exploded_calendar_join_equals_range_join(spark):
    cal = calendar(spark, [(D(2024, 1, 1), D(2024, 1, 7), 1), (D(2024, 1, 5), D(2024, 1, 11), 2),
                           (D(2024, 2, 1), D(2024, 2, 1), 3)])
    t = trips(spark, [f"2024-01-{d:02d} 10:00:00" for d in range(1, 20)] + ["2024-02-01 23:59:00"])
    dated = t.withColumn("d", F.to_date("trip_datetime"))
    brute = dated.join(cal, (dated.d >= cal.start_date) & (dated.d <= cal.end_date), "left")
    expected = sorted((r.trip_datetime, r.number_of_the_week) for r in brute.collect())
    got = sorted((r.trip_datetime, r.number_of_the_week) for r in weeks.attach_week(t, cal).collect())
    assert got == expected


def test_calendar_checks_find_reversed_overlap_and_gap(spark):
    cal = calendar(spark, [(D(2024, 1, 1), D(2024, 1, 7), 1), (D(2024, 1, 7), D(2024, 1, 13), 2),
                           (D(2024, 1, 20), D(2024, 1, 26), 4), (D(2024, 2, 9), D(2024, 2, 3), 6)])
    got = sorted((r.issue, r.number_of_the_week) for r in weeks.calendar_gaps_overlaps(cal).collect())
    assert got == [("gap", 4), ("gap", 6), ("overlap", 2), ("reversed", 6)]


def test_shuffled_fallback_beyond_the_broadcast_bound_gives_the_same_counts(spark, monkeypatch):
    from tests.helpers import data_dir
    from tripgrid.operators import joins
    from tripgrid.sources.tables import TripTables

    tables = TripTables(spark, data_dir("odd"))
    broadcast = sorted(map(tuple, weeks.weekly_counts(tables.bronze(), tables.calendar(), ["region"]).collect()),
                       key=str)
    monkeypatch.setattr(joins, "DEFAULT_BROADCAST_ROWS", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled_df = weeks.weekly_counts(tables.bronze(), tables.calendar(), ["region"])
        plan = shuffled_df._jdf.queryExecution().executedPlan().toString()
        shuffled = sorted(map(tuple, shuffled_df.collect()), key=str)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" not in plan
    assert shuffled == broadcast
