"""The reporting calendar: attaching weeks to trips and weekly counts.

Calendar rows are inclusive date intervals with a week number.  They may
overlap (two yearly calendars share the turn of the year), leave gaps, or
repeat numbers across years, and a trip matches *every* row containing its
date.  Instead of a range join, which Spark can only run as a nested loop,
each interval is expanded to its days and joined on the date: an equi-join
against a small, size-checked dimension.

Weekly reports first count trips per group and day, so only one row per
(group, day) reaches the join and the final aggregation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tripgrid.functions.times import trip_date
from tripgrid.operators.joins import bounded_broadcast

WEEK = "number_of_the_week"


def calendar_days(calendar: DataFrame) -> DataFrame:
    """One row per (day, calendar row) for every day inside a row's interval.

    Reversed intervals contain no day and are dropped before expansion, since
    ``sequence`` would otherwise count down.
    """
    return (
        calendar.filter(F.col("start_date") <= F.col("end_date"))
        .select(
            F.explode(F.sequence("start_date", "end_date")).alias("trip_date"),
            F.col(WEEK), F.col("start_date"), F.col("end_date"),
        )
    )


def attach_week(trips: DataFrame, calendar: DataFrame) -> DataFrame:
    """Left join of every trip to each calendar row containing its date.

    A date in two rows yields two output rows; a date in none yields one row
    whose week columns are NULL.
    """
    days = bounded_broadcast(calendar_days(calendar))
    dated = trips.withColumn("trip_date", trip_date(F.col("trip_datetime")))
    return dated.join(days, "trip_date", "left").drop("trip_date")


def daily_counts(trips: DataFrame, by: list[str | Column] | None = None) -> DataFrame:
    """Trips per group and calendar date (partial aggregation before any shuffle)."""
    by = list(by or [])
    return trips.groupBy(*by, trip_date(F.col("trip_datetime")).alias("trip_date")).agg(
        F.count(F.lit(1)).alias("n")
    )


def upload_counts(trips: DataFrame) -> DataFrame:
    """Trips per upload, region and date: small enough to stand in for the trips in weekly reports."""
    return daily_counts(trips, ["upload_id", "region"]).withColumnRenamed("n", "trips")


def _group_names(df: DataFrame, exclude: set[str]) -> list[str]:
    return [c for c in df.columns if c not in exclude]


def weekly_counts(trips: DataFrame, calendar: DataFrame,
                  by: list[str | Column] | None = None) -> DataFrame:
    """Trips per group and week number; trips outside the calendar form a NULL week.

    Equal week numbers from different years form one group and a date in two
    overlapping weeks counts in both.
    """
    return weekly_counts_of_days(daily_counts(trips, by), calendar)


def weekly_counts_of_days(daily: DataFrame, calendar: DataFrame) -> DataFrame:
    """The same from trips already counted per group and day: any columns besides ``trip_date`` and ``n``."""
    keys = _group_names(daily, {"trip_date", "n"})
    days = bounded_broadcast(calendar_days(calendar).select("trip_date", WEEK))
    matched = daily.join(days, "trip_date", "left")
    return matched.groupBy(*keys, WEEK).agg(F.sum("n").alias("trips"))


def weekly_average(counts: DataFrame, by: list[str] | None = None,
                   count_column: str = "trips",
                   name: str = "weekly_average_number_of_trips") -> DataFrame:
    """Sum of weekly counts divided by the number of non-NULL weeks, truncated.

    The NULL week adds to the sum but not to the divisor; with no non-NULL
    week the average is NULL.  Integer division keeps the report's semantics.
    """
    by = list(by or [])
    totals = counts.groupBy(*by).agg(
        F.sum(count_column).alias("_sum"), F.count(WEEK).alias("_weeks")
    )
    return totals.select(*by, F.expr("_sum div nullif(_weeks, 0)").alias(name))


def trips_outside_calendar(trips: DataFrame, calendar: DataFrame) -> DataFrame:
    """Trips per date for dates that lie in no calendar interval."""
    daily = daily_counts(trips)
    days = bounded_broadcast(calendar_days(calendar).select("trip_date").distinct())
    return daily.join(days, "trip_date", "left_anti").select("trip_date", F.col("n").alias("trips"))


def week_calendar(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """A Sunday-to-Saturday calendar from ``start`` to ``end``.

    Weeks are numbered continuously from 1.  The first week is clipped to
    ``start``; the last runs to its Saturday even past ``end``.  Generated with
    Spark, so the calendar can cover any range without overlapping yearly
    pieces.
    """
    frame = spark.range(1).select(
        F.lit(start).cast("date").alias("first_day"), F.lit(end).cast("date").alias("last_day")
    )
    # dayofweek: 1 = Sunday.  The Sunday on or before the first day:
    frame = frame.withColumn("first_sunday", F.date_sub("first_day", F.dayofweek("first_day") - 1))
    weeks = frame.select(
        "first_day",
        F.posexplode(F.sequence("first_sunday", "last_day", F.expr("interval 7 days"))).alias("i", "sunday"),
    )
    return weeks.select(
        F.greatest("sunday", "first_day").alias("start_date"),
        F.date_add("sunday", 6).alias("end_date"),
        (F.col("i") + 1).cast("int").alias(WEEK),
    )


def calendar_gaps_overlaps(calendar: DataFrame) -> DataFrame:
    """Reversed rows, and overlaps or gaps between consecutive rows by start date.

    The calendar is a small dimension, so ordering it in one window is cheap.
    """
    w = Window.orderBy("start_date", "end_date", WEEK)
    ordered = calendar.select(
        *calendar.columns,
        F.lag("start_date").over(w).alias("previous_start_date"),
        F.lag("end_date").over(w).alias("previous_end_date"),
    )
    reversed_rows = ordered.filter(F.col("end_date") < F.col("start_date")).select(
        F.lit("reversed").alias("issue"), "start_date", "end_date", WEEK,
        F.lit(None).cast("date").alias("previous_start_date"),
        F.lit(None).cast("date").alias("previous_end_date"),
    )
    has_previous = F.col("previous_end_date").isNotNull()
    overlap = ordered.filter(has_previous & (F.col("start_date") <= F.col("previous_end_date")))
    gap = ordered.filter(has_previous & (F.col("start_date") > F.date_add("previous_end_date", 1)))
    cols = ["start_date", "end_date", WEEK, "previous_start_date", "previous_end_date"]
    return reversed_rows.unionByName(overlap.select(F.lit("overlap").alias("issue"), *cols)).unionByName(
        gap.select(F.lit("gap").alias("issue"), *cols)
    )


def week_series(trips: DataFrame, calendar: DataFrame, by: list[str]) -> DataFrame:
    """Per group, every calendar week from its first matched week to its last.

    Weeks are calendar rows identified by ``start_date``; rows sharing a start
    date are one week whose number is the smallest among them.  Trips outside
    the calendar are left out.  Weeks without trips are present with 0, so the
    result is a gap-free series per group, ready for window functions.
    """
    weeks = (
        calendar.groupBy("start_date").agg(F.min(WEEK).alias(WEEK))
        .withColumn("week_index", F.row_number().over(Window.orderBy("start_date")))
    )
    days = calendar_days(calendar).select("trip_date", "start_date")
    daily = daily_counts(trips, by)
    counts = (
        daily.join(bounded_broadcast(days), "trip_date")
        .groupBy(*by, "start_date").agg(F.sum("n").alias("trips"))
    )
    weeks_b = bounded_broadcast(weeks)
    indexed = counts.join(weeks_b.select("start_date", "week_index"), "start_date")
    spans = indexed.groupBy(*by).agg(F.min("week_index").alias("_first"), F.max("week_index").alias("_last"))
    grid = spans.select(*by, F.explode(F.sequence("_first", "_last")).alias("week_index"))
    series = grid.join(weeks_b, "week_index").join(
        counts, [*by, "start_date"], "left"
    )
    return series.select(*by, "start_date", WEEK, "week_index",
                         F.coalesce(F.col("trips"), F.lit(0).cast("long")).alias("trips"))
