"""Reports over stored trips: counts, rankings, latest trips and datasource views.

Region and datasource texts are compared exactly (binary order, case, spaces
and Unicode form all significant).  Aggregations run with partial
(map-side) aggregation, so a region holding a large share of all trips sends
only one partial row per task through the shuffle.  "First row per group"
uses a ranking filter that Spark turns into a group limit applied before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tripgrid.functions.points import snap
from tripgrid.operators.joins import bounded_broadcast
from tripgrid.schemas import BRONZE_COLUMNS, COORDINATES, SILVER_KEYS



def similar_trips(trips: DataFrame, per_upload: bool = False) -> DataFrame:
    """Trips per region, snapped origin and destination cells and period of day.

    Direction matters; date and datasource are not keys.  With ``per_upload``
    the upload is part of the key, which is the per-file silver table.
    """
    keys = [F.col("region"), *[snap(F.col(c)).alias(c) for c in COORDINATES], F.col("period_of_day")]
    if per_upload:
        keys = [F.col("upload_id"), *keys]
    return trips.groupBy(*keys).agg(F.count("*").alias("number_of_trips"))


def region_trip_counts(trips: DataFrame) -> DataFrame:
    """Stored trips per exact region text."""
    return trips.groupBy("region").agg(F.count("*").alias("trips"))


def distinct_regions(trips: DataFrame) -> DataFrame:
    """Every distinct region text."""
    return trips.select("region").distinct()


def top_regions(trips: DataFrame, k: int = 2) -> DataFrame:
    """The ``k`` regions with most trips, ties to the smaller region text, with rank."""
    counts = region_trip_counts(trips)
    top = counts.orderBy(F.desc("trips"), F.asc("region")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("trips"), F.asc("region")))
    return top.select("region", "trips", rank.cast("int").alias("rank"))


def first_per_group(df: DataFrame, by: list[str], order: list[Column]) -> DataFrame:
    """The first row of each group under ``order``.

    Filtering on ``row_number() == 1`` lets Spark insert a per-partition group
    limit before the shuffle, so a hot group ships one row per task.
    """
    rn = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("_rn", rn).filter(F.col("_rn") == 1).drop("_rn")


def latest_order() -> list[Column]:
    """Newest first; ties to the smallest datasource, then the remaining columns ascending."""
    return [F.desc("trip_datetime"), F.asc("datasource"), *[F.asc(c) for c in COORDINATES],
            F.asc("period_of_day"), F.asc("upload_id")]


def latest_trip_per_region(trips: DataFrame) -> DataFrame:
    """Each region's latest trip; ties to the smallest datasource, then the other columns."""
    return first_per_group(trips.select(*BRONZE_COLUMNS), ["region"], latest_order())


def trips_in_regions(trips: DataFrame, regions: DataFrame | list[str]) -> DataFrame:
    """Trips whose region is one of ``regions`` (a list of texts or a one-column DataFrame).

    A semi join: each trip appears once however often its region is listed.
    """
    if isinstance(regions, list):
        if not regions:
            return trips.limit(0)
        spark = trips.sparkSession
        regions = spark.createDataFrame([(r,) for r in dict.fromkeys(regions)], "region string")
        return trips.join(F.broadcast(regions), "region", "left_semi")
    return trips.join(bounded_broadcast(regions.select("region").distinct()), "region", "left_semi")


def trips_of_datasource(trips: DataFrame, datasource: str) -> DataFrame:
    """Trips whose datasource equals ``datasource`` exactly."""
    return trips.filter(F.col("datasource") == F.lit(datasource))


def regions_for_datasource(trips: DataFrame, datasource: str) -> DataFrame:
    """Distinct regions where ``datasource`` reported a trip (exact text match)."""
    return trips_of_datasource(trips, datasource).select("region").distinct()


def latest_datasource_in_top_regions(trips: DataFrame, k: int = 2) -> DataFrame:
    """For each of the ``k`` busiest regions, the datasource of its latest trip.

    Counts and latest datasources come from the same pass over the trips.
    """
    busiest = latest_datasource_all_regions(trips).orderBy(F.desc("trips"), F.asc("region")).limit(k)
    return busiest.select("region", "latest_datasource")


def datasource_activity(trips: DataFrame) -> DataFrame:
    """First and last trip, distinct regions and trips per datasource.

    The distinct region count is exact: (datasource, region) pairs are
    reduced first, then counted, so no per-group set is materialised.
    """
    pairs = trips.groupBy("datasource", "region").agg(
        F.min("trip_datetime").alias("first_trip"), F.max("trip_datetime").alias("last_trip"),
        F.count("*").alias("trips"),
    )
    return pairs.groupBy("datasource").agg(
        F.min("first_trip").alias("first_trip"), F.max("last_trip").alias("last_trip"),
        F.count("*").alias("regions"), F.sum("trips").alias("trips"),
    )


def regions_per_datasource(trips: DataFrame) -> DataFrame:
    """Trips per (datasource, region) pair."""
    return trips.groupBy("datasource", "region").agg(F.count("*").alias("trips"))


def latest_datasource_all_regions(trips: DataFrame) -> DataFrame:
    """Every region's latest trip time, its smallest datasource at that time, and its trips.

    Trips are reduced to (region, datasource) pairs first, which hold all that is needed.
    """
    pairs = trips.groupBy("region", "datasource").agg(
        F.max("trip_datetime").alias("latest_trip_datetime"), F.count("*").alias("trips"))
    counted = pairs.withColumn("trips", F.sum("trips").over(Window.partitionBy("region")))
    latest = first_per_group(counted, ["region"], [F.desc("latest_trip_datetime"), F.asc("datasource")])
    return latest.select("region", F.col("datasource").alias("latest_datasource"), "latest_trip_datetime", "trips")


def busiest_routes_per_region(trips: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most travelled snapped routes per region, ranked."""
    routes = trips.groupBy("region", *[snap(F.col(c)).alias(c) for c in COORDINATES]).agg(
        F.count("*").alias("trips")
    )
    w = Window.partitionBy("region").orderBy(F.desc("trips"), *[F.asc(c) for c in COORDINATES])
    return routes.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)


def region_datasource_share(trips: DataFrame) -> DataFrame:
    """Each datasource's trips, its region's trips and its share of them."""
    pairs = regions_per_datasource(trips).withColumn("region_trips", F.sum("trips").over(Window.partitionBy("region")))
    return pairs.select("region", "datasource", "trips", "region_trips",
                        (F.col("trips") / F.col("region_trips")).alias("share"))


PERIOD_LABELS = ["Dawn", "Morning", "Afternoon", "Night"]


def period_mix_by_region(trips: DataFrame) -> DataFrame:
    """Trips per region and stored period label, one column per period."""
    counts = trips.groupBy("region").agg(
        *[F.count(F.when(F.col("period_of_day") == p, F.lit(1))).alias(p.lower()) for p in PERIOD_LABELS]
    )
    return counts.withColumn("total", sum((F.col(p.lower()) for p in PERIOD_LABELS[1:]), F.col("dawn")))


def hourly_profile_by_region(trips: DataFrame) -> DataFrame:
    """Trips per region, day of week (1 = Sunday) and hour of the wall-clock time."""
    return trips.groupBy(
        "region", F.dayofweek("trip_datetime").alias("day_of_week"), F.hour("trip_datetime").alias("hour")
    ).agg(F.count("*").alias("trips"))


def trip_dates(trips: DataFrame) -> DataFrame:
    """Trips per calendar date of the wall-clock trip time."""
    return trips.groupBy(F.to_date("trip_datetime").alias("trip_date")).agg(F.count("*").alias("trips"))


__all__ = [
    "similar_trips", "region_trip_counts", "distinct_regions", "top_regions", "first_per_group",
    "latest_trip_per_region", "trips_in_regions", "trips_of_datasource", "regions_for_datasource",
    "latest_datasource_in_top_regions", "datasource_activity", "regions_per_datasource",
    "latest_datasource_all_regions", "busiest_routes_per_region", "region_datasource_share",
    "period_mix_by_region", "hourly_profile_by_region", "trip_dates", "SILVER_KEYS",
]
