"""Analytical jobs: spelling review, estimates, weekly series, hotspots and clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tripgrid.operators import analytics, weeks
from tripgrid.plans.sql_common import CALENDAR_DAYS_SQL, VALID_LINE_SQL, coord_sql, raw_coord_sql, snap_sql, weekly_average_sql
from tripgrid.sources.tables import TripTables

# Default parameters of the analytical jobs.
DEFAULT_Z = 3.0
DEFAULT_MIN_TRIPS = 500
DEFAULT_SAMPLE_FRACTION = 0.05
DEFAULT_CLUSTERS = 8


def region_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Region spellings that fold to the same name (case, surrounding space, Unicode form)."""
    return analytics.region_name_variants(TripTables(spark, folder).bronze())


REGION_NAME_VARIANTS_SQL = """
select folded_region, list_sort(list(region)) as spellings, sum(n) as trips
from (select region, count(*) as n, lower(trim(nfc_normalize(region))) as folded_region
      from trips_bronze group by region)
group by folded_region having count(*) >= 2
"""


def approx_distinct_cells_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct origin cells and routes per region, with exact trip counts."""
    return analytics.approx_distinct_cells_by_region(TripTables(spark, folder).bronze())


EXACT_DISTINCT_CELLS_BY_REGION_SQL = f"""
select region,
       count(distinct ({snap_sql('origin_latitude')}, {snap_sql('origin_longitude')})) as cells,
       count(distinct ({snap_sql('origin_latitude')}, {snap_sql('origin_longitude')},
                       {snap_sql('destiny_latitude')}, {snap_sql('destiny_longitude')})) as routes,
       count(*) as trips
from trips_bronze group by region
"""


def sampled_weekly_average_by_region(spark: SparkSession, folder: str,
                                     fraction: float = DEFAULT_SAMPLE_FRACTION) -> DataFrame:
    """Weekly average per region estimated from a Bernoulli sample of ``fraction``."""
    tables = TripTables(spark, folder)
    return analytics.sampled_weekly_average_by_region(tables.bronze(), tables.calendar(), fraction)


EXACT_FRACTIONAL_WEEKLY_AVERAGE_BY_REGION_SQL = f"""
with days as ({CALENDAR_DAYS_SQL}),
w as (select t.region, days.number_of_the_week, count(*) as n
      from trips_bronze t left join days on cast(t.trip_datetime as date) = days.d group by all)
select region, sum(n) / nullif(count(number_of_the_week), 0) as weekly_average, sum(n) as trips
from w group by region
"""

_WEEK_SERIES_SQL = f"""
days as ({CALENDAR_DAYS_SQL}),
wk as (select start_date, min(number_of_the_week) as w, row_number() over (order by start_date) as idx
       from dim_number_of_week group by start_date),
c as (select t.region, days.start_date, count(*) as trips
      from trips_bronze t join days on cast(t.trip_datetime as date) = days.d group by 1, 2),
span as (select region, min(idx) as lo, max(idx) as hi from c join wk using (start_date) group by region),
s as (select span.region, wk.start_date, wk.w as number_of_the_week, coalesce(c.trips, 0) as trips
      from span join wk on wk.idx between span.lo and span.hi
      left join c on c.region = span.region and c.start_date = wk.start_date)
"""


def weekly_change_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Week-over-week change of each region's trips along the calendar's weeks."""
    tables = TripTables(spark, folder)
    return analytics.weekly_change_by_region(tables.bronze(), tables.calendar())


WEEKLY_CHANGE_BY_REGION_SQL = f"""
with {_WEEK_SERIES_SQL}
select region, start_date, number_of_the_week, trips,
       lag(trips) over (partition by region order by start_date) as previous_trips,
       trips - lag(trips) over (partition by region order by start_date) as change
from s
"""


def anomalous_weeks_by_region(spark: SparkSession, folder: str, z: float = DEFAULT_Z) -> DataFrame:
    """Weeks whose trip count is more than ``z`` standard deviations from the region's mean."""
    tables = TripTables(spark, folder)
    return analytics.anomalous_weeks_by_region(tables.bronze(), tables.calendar(), z)


ANOMALOUS_WEEKS_BY_REGION_SQL = f"""
with {_WEEK_SERIES_SQL},
st as (select *, avg(trips) over (partition by region) as mean,
              stddev_pop(trips) over (partition by region) as stddev,
              count(*) over (partition by region)::hugeint as n,
              sum(trips) over (partition by region)::hugeint as s1,
              sum(trips * trips) over (partition by region)::hugeint as s2 from s)
select region, start_date, number_of_the_week, trips, mean, stddev, (trips - mean) / stddev as score
from st where n * s2 - s1 * s1 > 0
  and (n * trips - s1) * (n * trips - s1) > {int(DEFAULT_Z ** 2)} * (n * s2 - s1 * s1)
"""


def forecast_weekly_trips_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Linear-trend forecast of each region's next weekly trip counts."""
    tables = TripTables(spark, folder)
    return analytics.forecast_weekly_trips_by_region(tables.bronze(), tables.calendar())


def infer_missing_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Suggested region for landed lines without one, from their origin cell."""
    tables = TripTables(spark, folder)
    return analytics.infer_missing_regions(tables.lines(), tables.bronze())


INFER_MISSING_REGIONS_SQL = f"""
with m as (select {snap_sql('origin_latitude')} as la, {snap_sql('origin_longitude')} as lo, region, count(*) as support
           from trips_bronze group by 1, 2, 3
           qualify row_number() over (partition by la, lo order by support desc, region) = 1),
l as (select upload_id, line_no, {coord_sql('origin_coord', 'lat')} as la, {coord_sql('origin_coord', 'lon')} as lo
      from trip_lines where region is null or regexp_full_match(region, '\\s*'))
select upload_id, line_no, m.region as suggested_region, m.support
from l left join m using (la, lo) where l.la is not null
"""


def busy_cell_hotspots(spark: SparkSession, folder: str, min_trips: int = DEFAULT_MIN_TRIPS) -> DataFrame:
    """Connected groups of adjacent origin cells with at least ``min_trips`` trips."""
    return analytics.busy_cell_hotspots(TripTables(spark, folder).bronze(), min_trips)


def cluster_trip_origins(spark: SparkSession, folder: str, k: int = DEFAULT_CLUSTERS) -> DataFrame:
    """``k`` clusters of similar routes (origin and destination), with their trips and centres."""
    return analytics.cluster_trip_origins(TripTables(spark, folder).bronze(), k)


def region_weekly_average_nfc(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly average per region, with spellings that fold to the same name counted together."""
    tables = TripTables(spark, folder)
    counts = weeks.weekly_counts(tables.bronze(), tables.calendar(), ["region"])
    folded = counts.withColumn("folded_region", analytics.fold_region("region")).groupBy("folded_region", weeks.WEEK).agg(F.sum("trips").alias("trips"))
    return weeks.weekly_average(folded, ["folded_region"])


REGION_WEEKLY_AVERAGE_NFC_SQL = weekly_average_sql(
    "select lower(trim(nfc_normalize(region))) as folded_region, trip_datetime from trips_bronze", "folded_region")


def trip_lengths_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Great-circle lengths of the valid landed trips per region, from the coordinates as written."""
    return analytics.trip_lengths_by_region(TripTables(spark, folder).lines())


_LAT1, _LON1, _LAT2, _LON2 = (f"radians({raw_coord_sql(p, axis)})" for p in ("origin_coord", "destination_coord") for axis in ("lat", "lon"))
TRIP_LENGTHS_BY_REGION_SQL = f"""
with p as (select region, {_LAT1} as a, {_LON1} as b, {_LAT2} as c, {_LON2} as d from trip_lines where {VALID_LINE_SQL}),
k as (select region, 2 * 6371 * asin(least(1, sqrt(sin((c - a) / 2) ** 2 + cos(a) * cos(c) * sin((d - b) / 2) ** 2))) as km
      from p where abs(a) <= radians(90) and abs(c) <= radians(90))
select region, count(*) as trips, sum(km) as total_km, avg(km) as average_km, max(km) as longest_km from k group by region
"""


def weekly_count_settling(spark: SparkSession, folder: str) -> DataFrame:
    """How each region's weekly count grew with the age of the week at which uploads arrived."""
    tables = TripTables(spark, folder)
    return analytics.weekly_count_settling(tables.bronze(), tables.uploads(), tables.calendar())


WEEKLY_COUNT_SETTLING_SQL = f"""
with days as ({CALENDAR_DAYS_SQL}), arrived as (select upload_id, min(uploaded_at) as uploaded_at from uploads group by 1),
c as (select region, start_date, floor(date_diff('day', start_date, cast(uploaded_at as date)) / 7)::int as age_weeks, count(*) as trips
      from trips_bronze t join days on cast(t.trip_datetime as date) = days.d left join arrived using (upload_id) group by all)
select *, case when age_weeks is not null then (sum(trips) over (partition by region, start_date order by age_weeks nulls last))::bigint end as trips_so_far from c
"""


def datasource_outages(spark: SparkSession, folder: str, days: int = 7) -> DataFrame:
    """Stretches without trips per region and datasource, to tell missing data from falling demand."""
    return analytics.datasource_outages(TripTables(spark, folder).bronze(), days)


DATASOURCE_OUTAGES_SQL = """
with active as (select distinct lower(trim(nfc_normalize(region))) as region, lower(trim(nfc_normalize(datasource))) as datasource,
                       cast(trip_datetime as date) as d from trips_bronze),
runs as (select *, lead(d) over (partition by region, datasource order by d) as resumed_on,
                (select max(d) from active) as latest from active)
select region, datasource, d + 1 as silent_from, resumed_on, (coalesce(resumed_on - 1, latest) - d)::int as silent_days
from runs where coalesce(resumed_on - 1, latest) - d >= 7
"""
