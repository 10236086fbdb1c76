"""Analytical views of stored trips: estimates, series, anomalies and spatial groups.

All of them reduce trips to small aggregates first (per region and week, per
cell, per route) and run the modelling step on those aggregates, so the cost
that grows with the data is a single partially-aggregated scan.
"""

from __future__ import annotations

import decimal
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from tripgrid.functions.points import point_latitude, point_longitude, snap, snapped_point
from tripgrid.functions.times import utc_date
from tripgrid.operators import weeks
from tripgrid.operators.joins import bounded_broadcast
from tripgrid.operators.lines import valid_trips
from tripgrid.operators.reports import first_per_group
from tripgrid.schemas import COORDINATES


# -- region spellings ----------------------------------------------------------------

def _fold(texts: pd.Series) -> pd.Series:
    """NFC composition, surrounding white space removed, lower case."""
    return texts.map(lambda s: None if s is None else unicodedata.normalize("NFC", s).strip().lower())


def fold_region(text: Column) -> Column:
    """Folded form of a region text (Arrow-batched Python, used on distinct texts only)."""
    return F.pandas_udf(_fold, "string")(text)


def region_name_variants(trips: DataFrame) -> DataFrame:
    """Folded region forms shared by two or more distinct stored spellings.

    Trips are counted per exact spelling first; only the (few) distinct
    spellings pass through the Python folding function.
    """
    spellings = trips.groupBy("region").agg(F.count("*").alias("trips"))
    folded = spellings.withColumn("folded_region", fold_region("region"))
    return (
        folded.groupBy("folded_region")
        .agg(F.sort_array(F.collect_list("region")).alias("spellings"), F.sum("trips").alias("trips"))
        .filter(F.size("spellings") >= 2)
    )


def with_folded(counts: DataFrame, columns: list[str]) -> DataFrame:
    """``counts`` with the folded form of each text column in its place.

    Only the distinct texts of a column pass through the Python folding function.
    """
    for column in columns:
        folded = counts.select(F.col(column).alias("_text")).distinct().withColumn("_folded", fold_region("_text"))
        counts = counts.join(folded, F.col(column) == F.col("_text")).withColumn(column, F.col("_folded")).drop("_text", "_folded")
    return counts


def datasource_outages(trips: DataFrame, days: int = 7) -> DataFrame:
    """Stretches of at least ``days`` dates in which a datasource reported no trip in a region.

    Regions and datasources are compared in folded form.  A stretch that lasts until the
    latest date in ``trips`` has no ``resumed_on``.
    """
    dates = trips.select("region", "datasource", F.to_date("trip_datetime").alias("trip_date")).distinct()
    latest = trips.agg(F.to_date(F.max("trip_datetime"))).first()[0]
    active = with_folded(dates, ["region", "datasource"]).distinct()
    following = F.lead("trip_date").over(Window.partitionBy("region", "datasource").orderBy("trip_date"))
    until = F.coalesce(F.date_sub("resumed_on", 1), F.lit(latest).cast("date"))
    return (active.withColumn("resumed_on", following).withColumn("silent_days", F.datediff(until, "trip_date"))
            .filter(F.col("silent_days") >= max(days, 1))
            .select("region", "datasource", F.date_add("trip_date", 1).alias("silent_from"), "resumed_on", "silent_days"))


# -- estimates ---------------------------------------------------------------------

def approx_distinct_cells_by_region(trips: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Estimated distinct origin cells and routes per region, exact trip counts.

    HLL sketches (``2 ** lg_config_k`` buckets, about 1.6% relative error at
    the default) are merged map-side, so a region holding a large share of
    trips costs one small sketch per task.  Small cardinalities are kept in
    the sketch's exact list mode.
    """
    cells = [snap(F.col(c)) for c in COORDINATES]

    def distinct(*cols: Column) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64(*cols), lg_config_k)).cast("long")

    return trips.groupBy("region").agg(
        distinct(cells[0], cells[1]).alias("cells"),
        distinct(*cells).alias("routes"),
        F.count("*").alias("trips"),
    )


def sampled_weekly_average_by_region(trips: DataFrame, calendar: DataFrame, fraction: float = 0.05,
                                     seed: int | None = None) -> DataFrame:
    """Weekly average per region estimated from a Bernoulli sample of trips.

    Each trip is kept with probability ``fraction``; weekly counts of the kept
    trips are scaled by ``1 / fraction`` and averaged over the weeks present.
    """
    sample = trips.sample(withReplacement=False, fraction=fraction, seed=seed)
    counts = weeks.weekly_counts(sample, calendar, ["region"])
    totals = counts.groupBy("region").agg(F.sum("trips").alias("_sum"), F.count(weeks.WEEK).alias("_weeks"))
    return totals.select(
        "region", (F.col("_sum") / F.lit(fraction) / F.nullif(F.col("_weeks"), F.lit(0))).alias("estimated_weekly_average")
    )


# -- weekly series --------------------------------------------------------------

def weekly_change_by_region(trips: DataFrame, calendar: DataFrame) -> DataFrame:
    """Trips per region and calendar week, with the previous week's count and the change."""
    series = weeks.week_series(trips, calendar, ["region"])
    prev = F.lag("trips").over(Window.partitionBy("region").orderBy("start_date"))
    return series.select(
        "region", "start_date", weeks.WEEK, "trips", prev.alias("previous_trips"),
        (F.col("trips") - prev).alias("change"),
    )


def anomalous_weeks_by_region(trips: DataFrame, calendar: DataFrame, z: float = 3.0) -> DataFrame:
    """Weeks whose count is more than ``z`` population standard deviations from the region's mean.

    The series includes zero-trip weeks between a region's first and last
    active week.  Each window partition is one region's series, whose length is
    bounded by the calendar.  The test is decided exactly: with ``n`` weeks,
    ``S`` the sum and ``Q`` the sum of squares of the counts,
    ``|trips - mean| > z * stddev`` is ``(n*trips - S)^2 > z^2 * (n*Q - S^2)``,
    evaluated in decimals, because a sparse series often sits exactly on the
    bound where floating-point rounding would decide.
    """
    series = weeks.week_series(trips, calendar, ["region"])
    w = Window.partitionBy("region")
    exact = "decimal(38,0)"
    stats = series.select(
        "*", F.avg("trips").over(w).alias("mean"), F.stddev_pop("trips").over(w).alias("stddev"),
        F.count("*").over(w).cast(exact).alias("_n"), F.sum("trips").over(w).cast(exact).alias("_s"),
        F.sum(F.col("trips").cast("decimal(19,0)") * F.col("trips").cast("decimal(19,0)")).over(w).cast(exact).alias("_q"),
    )
    z_squared = F.lit(str(decimal.Decimal(str(z)) ** 2)).cast("decimal(38,10)")
    spread = F.col("_n") * F.col("_q") - F.col("_s") * F.col("_s")
    deviation = F.col("_n") * F.col("trips").cast(exact) - F.col("_s")
    flagged = stats.filter((spread > 0) & (deviation * deviation > z_squared * spread))
    return flagged.select(
        "region", "start_date", weeks.WEEK, "trips", "mean", "stddev",
        ((F.col("trips") - F.col("mean")) / F.col("stddev")).alias("score"),
    )


def forecast_weekly_trips_by_region(trips: DataFrame, calendar: DataFrame, horizon: int = 4) -> DataFrame:
    """Least-squares linear trend over each region's whole weekly history, projected ``horizon`` weeks on.

    Every region's history runs to the last week with trips anywhere, so a region that
    fell silent counts zeros since then and all forecasts start from the same week.  The
    fit needs only five sums per region; forecasts are clipped at zero.
    """
    series = weeks.week_series(trips, calendar, ["region"])
    newest = series.agg(F.max(F.struct("week_index", "start_date")).alias("week")).first()["week"]
    last, last_start = newest or (0, None)
    x = (F.col("week_index") - last).cast("double")
    y = F.col("trips").cast("double")
    fit = series.groupBy("region").agg(
        F.count("*").alias("n"), F.sum(x).alias("sx"), F.sum(y).alias("sy"),
        F.sum(x * x).alias("sxx"), F.sum(x * y).alias("sxy"), (last - F.max("week_index")).alias("silent"),
    ).withColumns({
        # The silent weeks lie at 0, -1, ... and have no trips.
        "n": F.col("n") + F.col("silent"),
        "sx": F.col("sx") - F.col("silent") * (F.col("silent") - 1) / 2,
        "sxx": F.col("sxx") + F.col("silent") * (F.col("silent") - 1) * (2 * F.col("silent") - 1) / 6,
    }).withColumn("_last_start", F.lit(last_start).cast("date"))
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denom != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom).otherwise(F.lit(0.0))
    fit = fit.withColumn("slope", slope).withColumn(
        "intercept", (F.col("sy") - F.col("slope") * F.col("sx")) / F.col("n")
    )
    ahead = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("weeks_ahead"))
    value = F.greatest(F.lit(0.0), F.col("intercept") + F.col("slope") * F.col("weeks_ahead"))
    return ahead.select(
        "region", "weeks_ahead",
        F.date_add("_last_start", F.col("weeks_ahead") * 7).alias("week_start"),
        value.alias("forecast_trips"), F.col("slope").alias("trend_per_week"), F.col("n").alias("history_weeks"),
    )


# -- regions of missing lines ------------------------------------------------------------

def region_by_origin_cell(trips: DataFrame) -> DataFrame:
    """For each origin cell, the region with most stored trips starting there (ties: smallest text)."""
    counts = trips.groupBy(
        snap(F.col("origin_latitude")).alias("cell_latitude"),
        snap(F.col("origin_longitude")).alias("cell_longitude"), "region",
    ).agg(F.count("*").alias("support"))
    return first_per_group(counts, ["cell_latitude", "cell_longitude"], [F.desc("support"), F.asc("region")])


def infer_missing_regions(lines: DataFrame, trips: DataFrame) -> DataFrame:
    """Suggested region for landed lines without one, from the region owning their origin cell.

    Only the cells of such lines are needed, so stored trips are first cut to
    those cells with a semi join against the (size-checked) candidate cells;
    the per-cell vote then aggregates just those trips.
    """
    missing = F.col("region").isNull() | F.col("region").rlike(r"^\s*$")
    lat, lon = snapped_point(F.col("origin_coord"))
    candidates = lines.filter(missing).select(
        "upload_id", "line_no", lat.alias("cell_latitude"), lon.alias("cell_longitude")
    ).filter(F.col("cell_latitude").isNotNull())
    cells = bounded_broadcast(candidates.select("cell_latitude", "cell_longitude").distinct())
    stored = trips.withColumns({
        "cell_latitude": snap(F.col("origin_latitude")), "cell_longitude": snap(F.col("origin_longitude")),
    }).join(cells, ["cell_latitude", "cell_longitude"], "left_semi")
    model = region_by_origin_cell(stored)
    return candidates.join(model, ["cell_latitude", "cell_longitude"], "left").select(
        "upload_id", "line_no", F.col("region").alias("suggested_region"), "support"
    )


# -- hotspots -------------------------------------------------------------------------------

def _cell_index(value: Column) -> Column:
    return F.round(value * 10).cast("int")


def busy_cell_hotspots(trips: DataFrame, min_trips: int = 500) -> DataFrame:
    """Group adjacent busy origin cells (eight neighbours) into connected hotspots.

    Connected components are found by min-label propagation over the busy-cell
    adjacency graph, with a pointer-jumping step each round.  The graph has at
    most eight edges per busy cell.  Each round's labels are checkpointed to
    the shared checkpoint folder, which keeps lineage short and lets a lost
    executor recompute one round instead of all of them.  Every cell's label
    ends as the smallest (latitude, longitude) cell of its component.
    """
    cells = trips.groupBy(
        snap(F.col("origin_latitude")).alias("origin_latitude"),
        snap(F.col("origin_longitude")).alias("origin_longitude"),
    ).agg(F.count("*").alias("trips")).filter(F.col("trips") >= min_trips)
    # Orderable id: (latitude, longitude) lexicographic order as one long.
    cells = cells.select(
        "*",
        ((_cell_index(F.col("origin_latitude")) + 1000).cast("long") * 10_000
         + (_cell_index(F.col("origin_longitude")) + 5000)).alias("cell"),
        _cell_index(F.col("origin_latitude")).alias("i"), _cell_index(F.col("origin_longitude")).alias("j"),
    ).checkpoint()
    offsets = F.array(*[F.struct(F.lit(di).alias("di"), F.lit(dj).alias("dj"))
                        for di in (-1, 0, 1) for dj in (-1, 0, 1) if (di, dj) != (0, 0)])
    probes = cells.select(F.col("cell").alias("src"), "i", "j", F.explode(offsets).alias("o")).select(
        "src", (F.col("i") + F.col("o.di")).alias("i"), (F.col("j") + F.col("o.dj")).alias("j")
    )
    edges = probes.join(cells.select(F.col("cell").alias("dst"), "i", "j"), ["i", "j"]).select("src", "dst")
    edges = edges.checkpoint()
    labels = cells.select("cell", F.col("cell").alias("label"))
    while True:  # labels only ever fall, so this ends
        pushed = edges.join(labels, edges.src == labels.cell).select(F.col("dst").alias("cell"), "label")
        spread = labels.unionByName(pushed).groupBy("cell").agg(F.min("label").alias("label"))
        parent = spread.select(F.col("cell").alias("label"), F.col("label").alias("jump"))
        jumped = spread.join(parent, "label", "left").select(
            "cell", F.least("label", F.coalesce("jump", "label")).alias("label")
        ).checkpoint()
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "cell").filter(
            F.col("label") != F.col("old")
        ).limit(1).count()
        labels = jumped
        if changed == 0:
            break
    heads = cells.select(F.col("cell").alias("label"), F.col("origin_latitude").alias("hotspot_latitude"),
                         F.col("origin_longitude").alias("hotspot_longitude"))
    labelled = cells.join(labels, "cell").join(heads, "label")
    totals = labelled.groupBy("label").agg(F.sum("trips").alias("hotspot_trips"))
    return labelled.join(totals, "label").select(
        "origin_latitude", "origin_longitude", "trips", "hotspot_latitude", "hotspot_longitude", "hotspot_trips"
    )


# -- clusters ----------------------------------------------------------------------------

def cluster_trip_origins(trips: DataFrame, k: int = 8, seed: int = 7, max_iter: int = 30) -> DataFrame:
    """k-means groups of similar trips over (origin, destination) coordinates.

    Trips are first reduced to snapped routes with their trip counts, which
    become k-means weights: the clustering objective over trips is unchanged
    but each iteration scans the much smaller route table.  Returns one row
    per route with its trips, its cluster and the cluster's centre.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    routes = trips.groupBy(*[snap(F.col(c)).alias(c) for c in COORDINATES]).agg(
        F.count("*").cast("double").alias("weight")
    )
    features = VectorAssembler(inputCols=COORDINATES, outputCol="features").transform(routes).checkpoint()
    model = KMeans(k=k, seed=seed, maxIter=max_iter, weightCol="weight", featuresCol="features",
                   predictionCol="cluster").fit(features)
    assigned = model.transform(features)
    centres = trips.sparkSession.createDataFrame(
        [(i, *map(float, centre)) for i, centre in enumerate(model.clusterCenters())],
        ", ".join(["cluster int", *(f"centre_{c} double" for c in COORDINATES)]))
    return assigned.select("cluster", *COORDINATES, F.col("weight").cast("long").alias("trips")).join(F.broadcast(centres), "cluster")


# -- distances and late counts -------------------------------------------------------

EARTH_RADIUS_KM = 6371


def trip_lengths_by_region(lines: DataFrame) -> DataFrame:
    """Great-circle lengths of valid trip lines per exact region text.

    Lines with a latitude beyond a pole have no length and are left out.
    """
    points = valid_trips(lines).select("region", *(F.radians(part(F.col(point))).alias(f"{name}{i}") for i, point in enumerate(("origin_coord", "destination_coord"))
                                                   for name, part in (("lat", point_latitude), ("lon", point_longitude))))
    half = lambda name: F.pow(F.sin((F.col(f"{name}1") - F.col(f"{name}0")) / 2), 2)
    share = half("lat") + F.cos("lat0") * F.cos("lat1") * half("lon")
    pole = F.radians(F.lit(90.0))
    lengths = points.filter((F.abs("lat0") <= pole) & (F.abs("lat1") <= pole)).select(
        "region", (2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(share)))).alias("km"))
    return lengths.groupBy("region").agg(F.count("*").alias("trips"), F.sum("km").alias("total_km"), F.avg("km").alias("average_km"), F.max("km").alias("longest_km"))


def weekly_count_settling(trips: DataFrame, uploads: DataFrame, calendar: DataFrame) -> DataFrame:
    """Trips per region and week by the age in weeks the week had when their upload arrived.

    ``trips_so_far`` adds up all smaller ages.  Trips of unlisted uploads have no age.
    """
    arrived = uploads.groupBy("upload_id").agg(F.min(utc_date(F.col("uploaded_at"))).alias("arrived"))
    days = bounded_broadcast(weeks.calendar_days(calendar).select("trip_date", "start_date"))
    age = F.floor(F.date_diff("arrived", "start_date") / 7).cast("int").alias("age_weeks")
    counts = (weeks.daily_counts(trips, ["region", "upload_id"]).join(days, "trip_date").join(arrived, "upload_id", "left")
              .groupBy("region", "start_date", age).agg(F.sum("n").alias("trips")))
    so_far = F.sum("trips").over(Window.partitionBy("region", "start_date").orderBy(F.asc_nulls_last("age_weeks")))
    return counts.withColumn("trips_so_far", F.when(F.col("age_weeks").isNotNull(), so_far))


__all__ = [
    "region_name_variants", "approx_distinct_cells_by_region", "sampled_weekly_average_by_region",
    "weekly_change_by_region", "anomalous_weeks_by_region", "forecast_weekly_trips_by_region",
    "region_by_origin_cell", "infer_missing_regions", "busy_cell_hotspots", "cluster_trip_origins",
    "trip_lengths_by_region", "weekly_count_settling",
]
