"""Reports over the stored trip table (and the reporting calendar).

The four core reports are the weekly average number of trips in a bounding
box, the weekly average per region, the latest datasource of the busiest
regions, and the regions where a datasource appears; the other jobs are
views around them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tripgrid.operators import reports, spatial, weeks
from tripgrid.operators.joins import bounded_broadcast
from tripgrid.plans.sql_common import CALENDAR_DAYS_SQL, snap_sql, weekly_average_sql
from tripgrid.sources.tables import TripTables

# Default box for the box reports, as two opposite corners (lat1, lon1) and (lat2, lon2).
DEFAULT_BOX = (50.0, 14.5, 53.5, 9.8)
# Default datasource for the datasource reports.
DEFAULT_DATASOURCE = "cheap_mobile"
# Number of busiest regions in the top-region reports.
DEFAULT_TOP_K = 2

_COORDS_SNAPPED_SQL = ", ".join(
    f"{snap_sql(c)} as {c}" for c in ["origin_latitude", "origin_longitude", "destiny_latitude", "destiny_longitude"]
)


# -- silver -----------------------------------------------------------------

def similar_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Silver totals over all uploads: trips per region, snapped route and period."""
    return reports.similar_trips(TripTables(spark, folder).bronze())


SIMILAR_TRIPS_SQL = f"""
select region, {_COORDS_SNAPPED_SQL}, period_of_day, count(*) as number_of_trips
from trips_bronze group by all
"""


# -- counts and rankings ------------------------------------------------------

def region_trip_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored trips per exact region text."""
    return reports.region_trip_counts(TripTables(spark, folder).bronze())


REGION_TRIP_COUNTS_SQL = "select region, count(*) as trips from trips_bronze group by region"


def distinct_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct region text in the stored trips."""
    return reports.distinct_regions(TripTables(spark, folder).bronze())


DISTINCT_REGIONS_SQL = "select distinct region from trips_bronze"


def top_regions(spark: SparkSession, folder: str, k: int = DEFAULT_TOP_K) -> DataFrame:
    """The ``k`` regions with most trips, ranked, ties to the smaller region text."""
    return reports.top_regions(TripTables(spark, folder).bronze(), k)


TOP_REGIONS_SQL = f"""
select region, trips, rank::int as rank from (
  select region, count(*) as trips,
         row_number() over (order by count(*) desc, region) as rank
  from trips_bronze group by region) where rank <= {DEFAULT_TOP_K}
"""


def latest_trip_per_region(spark: SparkSession, folder: str) -> DataFrame:
    """Each region's most recent stored trip."""
    return reports.latest_trip_per_region(TripTables(spark, folder).bronze())


LATEST_TRIP_PER_REGION_SQL = """
select region, datasource, origin_latitude, origin_longitude, destiny_latitude, destiny_longitude,
       trip_datetime, period_of_day, upload_id
from trips_bronze
qualify row_number() over (partition by region order by trip_datetime desc, datasource, origin_latitude,
        origin_longitude, destiny_latitude, destiny_longitude, period_of_day, upload_id) = 1
"""


def trips_in_regions(spark: SparkSession, folder: str, regions: list[str] | None = None) -> DataFrame:
    """Stored trips of the listed regions; by default the busiest ``DEFAULT_TOP_K`` regions."""
    bronze = TripTables(spark, folder).bronze()
    if regions is None:
        return reports.trips_in_regions(bronze, reports.top_regions(bronze, DEFAULT_TOP_K))
    return reports.trips_in_regions(bronze, regions)


TRIPS_IN_REGIONS_SQL = f"""
select * from trips_bronze where region in (
  select region from trips_bronze group by region order by count(*) desc, region limit {DEFAULT_TOP_K})
"""


def trips_of_datasource(spark: SparkSession, folder: str, datasource: str = DEFAULT_DATASOURCE) -> DataFrame:
    """Stored trips reported by ``datasource`` (exact text)."""
    return reports.trips_of_datasource(TripTables(spark, folder).bronze(), datasource)


TRIPS_OF_DATASOURCE_SQL = f"select * from trips_bronze where datasource = '{DEFAULT_DATASOURCE}'"


def regions_for_datasource(spark: SparkSession, folder: str, datasource: str = DEFAULT_DATASOURCE) -> DataFrame:
    """Regions where ``datasource`` has reported trips."""
    return reports.regions_for_datasource(TripTables(spark, folder).bronze(), datasource)


REGIONS_FOR_DATASOURCE_SQL = f"select distinct region from trips_bronze where datasource = '{DEFAULT_DATASOURCE}'"


def latest_datasource_in_top_regions(spark: SparkSession, folder: str, k: int = DEFAULT_TOP_K) -> DataFrame:
    """The datasource of the latest trip in each of the ``k`` busiest regions."""
    return reports.latest_datasource_in_top_regions(TripTables(spark, folder).bronze(), k)


LATEST_DATASOURCE_IN_TOP_REGIONS_SQL = f"""
select region, datasource as latest_datasource from trips_bronze
where region in (select region from trips_bronze group by region order by count(*) desc, region
                 limit {DEFAULT_TOP_K})
qualify row_number() over (partition by region order by trip_datetime desc, datasource) = 1
"""


def datasource_activity(spark: SparkSession, folder: str) -> DataFrame:
    """First and last trip, regions and trips of every datasource."""
    return reports.datasource_activity(TripTables(spark, folder).bronze())


DATASOURCE_ACTIVITY_SQL = """
select datasource, min(trip_datetime) as first_trip, max(trip_datetime) as last_trip,
       count(distinct region) as regions, count(*) as trips
from trips_bronze group by datasource
"""


def regions_per_datasource(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per datasource and region."""
    return reports.regions_per_datasource(TripTables(spark, folder).bronze())


REGIONS_PER_DATASOURCE_SQL = "select datasource, region, count(*) as trips from trips_bronze group by all"


def latest_datasource_all_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Every region's latest trip time, its datasource and the region's trips."""
    return reports.latest_datasource_all_regions(TripTables(spark, folder).bronze())


LATEST_DATASOURCE_ALL_REGIONS_SQL = """
select region, datasource as latest_datasource, trip_datetime as latest_trip_datetime,
       count(*) over (partition by region) as trips
from trips_bronze
qualify row_number() over (partition by region order by trip_datetime desc, datasource) = 1
"""


def busiest_routes_per_region(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` most travelled snapped routes in each region."""
    return reports.busiest_routes_per_region(TripTables(spark, folder).bronze(), k)


BUSIEST_ROUTES_PER_REGION_SQL = f"""
select *, row_number() over (partition by region order by trips desc, origin_latitude, origin_longitude,
       destiny_latitude, destiny_longitude)::int as rank
from (select region, {_COORDS_SNAPPED_SQL}, count(*) as trips from trips_bronze group by all)
qualify rank <= 10
"""


def region_datasource_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each datasource's share of its region's trips."""
    return reports.region_datasource_share(TripTables(spark, folder).bronze())


REGION_DATASOURCE_SHARE_SQL = """
select region, datasource, count(*) as trips, sum(count(*)) over (partition by region)::bigint as region_trips,
       count(*) / sum(count(*)) over (partition by region) as share
from trips_bronze group by region, datasource
"""


def period_mix_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Each region's trips split over the four periods of the day."""
    return reports.period_mix_by_region(TripTables(spark, folder).bronze())


PERIOD_MIX_BY_REGION_SQL = """
select region, count(*) filter (period_of_day = 'Dawn') as dawn,
       count(*) filter (period_of_day = 'Morning') as morning,
       count(*) filter (period_of_day = 'Afternoon') as afternoon,
       count(*) filter (period_of_day = 'Night') as night,
       count(*) filter (period_of_day in ('Dawn', 'Morning', 'Afternoon', 'Night')) as total
from trips_bronze group by region
"""


def hourly_profile_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per region, day of week and hour."""
    return reports.hourly_profile_by_region(TripTables(spark, folder).bronze())


HOURLY_PROFILE_BY_REGION_SQL = """
select region, (dayofweek(trip_datetime) + 1)::int as day_of_week, hour(trip_datetime)::int as hour,
       count(*) as trips
from trips_bronze group by all
"""


def trip_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Stored trips per calendar date."""
    return reports.trip_dates(TripTables(spark, folder).bronze())


TRIP_DATES_SQL = "select cast(trip_datetime as date) as trip_date, count(*) as trips from trips_bronze group by 1"


def scan_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """The stored trip table exactly as stored (Parquet); see ``sources.sinks.read_bronze_jdbc``."""
    return TripTables(spark, folder).bronze()


SCAN_BRONZE_SQL = "select * from trips_bronze"


# -- boxes ------------------------------------------------------------------------

def normalize_boxes(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered bounds of every stored bounding box."""
    return spatial.normalize_boxes(TripTables(spark, folder).boxes())


NORMALIZE_BOXES_SQL = """
select box_id, box_name, least(lat1, lat2) as min_lat, greatest(lat1, lat2) as max_lat,
       least(lon1, lon2) as min_lon, greatest(lon1, lon2) as max_lon
from bounding_boxes
"""


def _box_sql(lat1: float, lon1: float, lat2: float, lon2: float) -> str:
    lo_lat, hi_lat, lo_lon, hi_lon = min(lat1, lat2), max(lat1, lat2), min(lon1, lon2), max(lon1, lon2)
    return (
        f"{snap_sql('origin_latitude')} between {lo_lat} and {hi_lat} and "
        f"{snap_sql('destiny_latitude')} between {lo_lat} and {hi_lat} and "
        f"{snap_sql('origin_longitude')} between {lo_lon} and {hi_lon} and "
        f"{snap_sql('destiny_longitude')} between {lo_lon} and {hi_lon}"
    )


def trips_in_box(spark: SparkSession, folder: str, box: tuple[float, float, float, float] = DEFAULT_BOX) -> DataFrame:
    """Stored trips with both ends in the box, edges included."""
    return spatial.filter_box(TripTables(spark, folder).bronze(), *box)


TRIPS_IN_BOX_SQL = f"select * from trips_bronze where {_box_sql(*DEFAULT_BOX)}"


def weekly_average_in_box(spark: SparkSession, folder: str,
                          box: tuple[float, float, float, float] = DEFAULT_BOX) -> DataFrame:
    """Weekly average number of trips with both ends in the box (one row, possibly NULL)."""
    tables = TripTables(spark, folder)
    inside = spatial.filter_box(tables.bronze(), *box)
    return weeks.weekly_average(weeks.weekly_counts(inside, tables.calendar()))


WEEKLY_AVERAGE_IN_BOX_SQL = weekly_average_sql(f"select * from trips_bronze where {_box_sql(*DEFAULT_BOX)}", None)


def weekly_average_per_box(spark: SparkSession, folder: str) -> DataFrame:
    """The box weekly average for every stored box at once (NULL for boxes without trips)."""
    tables = TripTables(spark, folder)
    matched = spatial.route_days_in_boxes(tables.bronze(), tables.boxes())
    days = weeks.calendar_days(tables.calendar()).select("trip_date", weeks.WEEK)
    counts = (
        matched.join(bounded_broadcast(days), "trip_date", "left")
        .groupBy("box_id", weeks.WEEK).agg(F.sum("n").alias("trips"))
    )
    averages = weeks.weekly_average(counts, ["box_id"])
    return tables.boxes().select("box_id").join(averages, "box_id", "left")


WEEKLY_AVERAGE_PER_BOX_SQL = f"""
with b as (select box_id, least(lat1, lat2) as a, greatest(lat1, lat2) as z,
                  least(lon1, lon2) as l, greatest(lon1, lon2) as r from bounding_boxes),
t as (select {_COORDS_SNAPPED_SQL}, cast(trip_datetime as date) as d from trips_bronze),
days as ({CALENDAR_DAYS_SQL}),
w as (select b.box_id, days.number_of_the_week, count(*) as n
      from b join t on t.origin_latitude between a and z and t.destiny_latitude between a and z
                   and t.origin_longitude between l and r and t.destiny_longitude between l and r
      left join days on t.d = days.d group by all),
avgs as (select box_id, (case when count(number_of_the_week) = 0 then null
                         else sum(n) // count(number_of_the_week) end)::bigint as weekly_average_number_of_trips
         from w group by box_id)
select bounding_boxes.box_id, avgs.weekly_average_number_of_trips
from bounding_boxes left join avgs using (box_id)
"""


# -- weekly ---------------------------------------------------------------------

def attach_week(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored trip with each calendar week containing its date (or NULL week columns)."""
    tables = TripTables(spark, folder)
    return weeks.attach_week(tables.bronze(), tables.calendar())


ATTACH_WEEK_SQL = f"""
with days as ({CALENDAR_DAYS_SQL})
select t.*, days.number_of_the_week, days.start_date, days.end_date
from trips_bronze t left join days on cast(t.trip_datetime as date) = days.d
"""


def weekly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored trips per week number, NULL for dates outside the calendar."""
    tables = TripTables(spark, folder)
    return weeks.weekly_counts(tables.bronze(), tables.calendar())


WEEKLY_COUNTS_SQL = f"""
with days as ({CALENDAR_DAYS_SQL})
select days.number_of_the_week, count(*) as trips
from trips_bronze t left join days on cast(t.trip_datetime as date) = days.d group by 1
"""


def weekly_counts_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Stored trips per region and week number."""
    tables = TripTables(spark, folder)
    return weeks.weekly_counts(tables.bronze(), tables.calendar(), ["region"])


WEEKLY_COUNTS_BY_REGION_SQL = f"""
with days as ({CALENDAR_DAYS_SQL})
select t.region, days.number_of_the_week, count(*) as trips
from trips_bronze t left join days on cast(t.trip_datetime as date) = days.d group by 1, 2
"""


def weekly_average_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Per region: trips summed over its weeks, divided by its number of active weeks."""
    tables = TripTables(spark, folder)
    return weeks.weekly_average(weeks.weekly_counts(tables.bronze(), tables.calendar(), ["region"]), ["region"])


WEEKLY_AVERAGE_BY_REGION_SQL = weekly_average_sql("select * from trips_bronze", "region")


def weekly_average_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly average number of trips per period of day, over the weeks each period had trips."""
    tables = TripTables(spark, folder)
    counts = weeks.weekly_counts(tables.bronze(), tables.calendar(), ["period_of_day"])
    return weeks.weekly_average(counts, ["period_of_day"])


WEEKLY_AVERAGE_BY_PERIOD_SQL = weekly_average_sql("select * from trips_bronze", "period_of_day")


def weekly_average_by_region_folded(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly average per region, with regions equal when they differ only in case or trailing spaces."""
    tables = TripTables(spark, folder)
    key = F.lower(F.rtrim(F.col("region"))).alias("region_key")
    counts = weeks.weekly_counts(tables.bronze(), tables.calendar(), [key])
    return weeks.weekly_average(counts, ["region_key"])


WEEKLY_AVERAGE_BY_REGION_FOLDED_SQL = weekly_average_sql(
    "select lower(rtrim(region, ' ')) as region_key, trip_datetime from trips_bronze", "region_key"
)


def weekly_counts_by_datasource(spark: SparkSession, folder: str) -> DataFrame:
    """Stored trips per datasource and week number, with the datasource's weekly average."""
    tables = TripTables(spark, folder)
    counts = weeks.weekly_counts(tables.bronze(), tables.calendar(), ["datasource"])
    averages = weeks.weekly_average(counts, ["datasource"], name="weekly_average")
    return counts.join(averages, "datasource")


WEEKLY_COUNTS_BY_DATASOURCE_SQL = f"""
with days as ({CALENDAR_DAYS_SQL}),
w as (select t.datasource, days.number_of_the_week, count(*) as trips
      from trips_bronze t left join days on cast(t.trip_datetime as date) = days.d group by 1, 2)
select *, (case when count(number_of_the_week) over (partition by datasource) = 0 then null
          else sum(trips) over (partition by datasource) // count(number_of_the_week) over (partition by datasource)
          end)::bigint as weekly_average
from w
"""


def trips_outside_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Stored trips per date for dates in no calendar week."""
    tables = TripTables(spark, folder)
    return weeks.trips_outside_calendar(tables.bronze(), tables.calendar())


TRIPS_OUTSIDE_CALENDAR_SQL = f"""
with days as ({CALENDAR_DAYS_SQL})
select cast(trip_datetime as date) as trip_date, count(*) as trips from trips_bronze
where cast(trip_datetime as date) not in (select d from days) group by 1
"""


def cell_weekly_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Trips starting in each snapped origin cell per week number (NULL week included)."""
    tables = TripTables(spark, folder)
    cells = [spatial.snap(F.col("origin_latitude")).alias("origin_latitude"),
             spatial.snap(F.col("origin_longitude")).alias("origin_longitude")]
    return weeks.weekly_counts(tables.bronze(), tables.calendar(), cells)


CELL_WEEKLY_HEATMAP_SQL = f"""
with days as ({CALENDAR_DAYS_SQL})
select {snap_sql('origin_latitude')} as origin_latitude, {snap_sql('origin_longitude')} as origin_longitude,
       days.number_of_the_week, count(*) as trips
from trips_bronze t left join days on cast(t.trip_datetime as date) = days.d group by 1, 2, 3
"""


def calendar_gaps_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Reversed rows, overlaps and gaps in the reporting calendar."""
    return weeks.calendar_gaps_overlaps(TripTables(spark, folder).calendar())


CALENDAR_GAPS_OVERLAPS_SQL = """
with o as (select *, lag(start_date) over w as previous_start_date, lag(end_date) over w as previous_end_date
           from dim_number_of_week window w as (order by start_date, end_date, number_of_the_week))
select 'reversed' as issue, start_date, end_date, number_of_the_week,
       null::date as previous_start_date, null::date as previous_end_date from o where end_date < start_date
union all
select 'overlap', start_date, end_date, number_of_the_week, previous_start_date, previous_end_date
from o where previous_end_date is not null and start_date <= previous_end_date
union all
select 'gap', start_date, end_date, number_of_the_week, previous_start_date, previous_end_date
from o where previous_end_date is not null and start_date > previous_end_date + 1
"""


def trips_between_boxes(spark: SparkSession, folder: str) -> DataFrame:
    """Trips from each named area to each other one per period of day."""
    tables = TripTables(spark, folder)
    return spatial.trips_between_boxes(tables.bronze(), tables.boxes())


TRIPS_BETWEEN_BOXES_SQL = f"""
with b as (select box_id, least(lat1, lat2) as a, greatest(lat1, lat2) as b, least(lon1, lon2) as c, greatest(lon1, lon2) as d from bounding_boxes),
t as (select {snap_sql("origin_latitude")} as oa, {snap_sql("origin_longitude")} as oo, {snap_sql("destiny_latitude")} as ea,
             {snap_sql("destiny_longitude")} as eo, period_of_day from trips_bronze)
select o.box_id as origin_box_id, e.box_id as destination_box_id, period_of_day, count(*) as trips
from t left join b o on oa between o.a and o.b and oo between o.c and o.d
       left join b e on ea between e.a and e.b and eo between e.c and e.d
group by all
"""
